"""People profiles and history operators against brute-force versions."""

from __future__ import annotations

import itertools

from snapfeed.operators import history, people

COLS = ["name", "age", "gender", "address", "phone_num"]
SCHEMA = "name string, age int, gender string, address string, phone_num long, as_of_date string"


def _brute_clusters(rows):
    names = sorted({r[0] for r in rows if r[0] is not None})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_phone = {}
    for n, ph in ((r[0], r[4]) for r in rows):
        if n is not None and ph is not None:
            by_phone.setdefault(ph, []).append(n)
    for group in by_phone.values():
        for a, b in itertools.combinations(group, 2):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in names}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    return {n: (min(members[c]), len(members[c])) for n, c in comp.items()}


def test_phone_clusters_match_union_find(spark):
    # A chain a-b-c-d through phones 1..3, a separate pair, a loner, NULLs.
    rows = [
        ("d", 1, "m", "x", 3), ("c", 1, "m", "x", 3), ("c", 1, "m", "x", 2), ("b", 1, "m", "x", 2),
        ("b", 1, "m", "x", 1), ("a", 1, "m", "x", 1), ("p", 1, "m", "x", 9), ("q", 1, "m", "x", 9),
        ("z", 1, "m", "x", None), (None, 1, "m", "x", 9), ("A", 1, "m", "x", 1),
    ]
    df = spark.createDataFrame([r + ("1",) for r in rows], SCHEMA)
    got = {r.name: (r.cluster, r.size) for r in people.phone_clusters(df).collect()}
    assert got == _brute_clusters(rows)


def test_validity_ranges_and_change_counts(spark):
    rows = [
        ("x", None, None, None, None, "946684800000"),
        ("x", None, None, None, None, "1000000000000"),
        ("x", None, None, None, None, "3000000000000"),
        ("y", 1, "f", "a", 5, "1000000000000"), ("y", 1, "f", "a", 5, "1000000000000"),
        ("y", 1, "f", "a", 5, "2000000000000"),
        ("Y", 1, "f", "a", 5, "3000000000000"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.name, r.valid_from, r.valid_to) for r in history.validity_ranges(df, COLS).collect())
    assert got == [
        ("Y", "3000000000000", None),
        ("x", "3000000000000", None),
        ("x", "946684800000", "2000000000000"),
        ("y", "1000000000000", "3000000000000"),
    ]
    steps = {r.to_version: (r.rows_from, r.rows_to, r.added, r.removed)
             for r in history.version_change_counts(df, COLS).collect()}
    assert steps == {
        "1000000000000": (1, 3, 2, 0),
        "2000000000000": (3, 1, 0, 2),
        "3000000000000": (1, 2, 2, 1),
    }


def test_name_variants_and_heavy_hitters(spark):
    rows = [("Ann", "1"), ("ann ", "1"), ("ANN", "1"), ("Bob", "1"), (None, "1")] + [("UNASSIGNED", "1")] * 5
    df = spark.createDataFrame([(n, None, None, None, None, v) for n, v in rows], SCHEMA)
    got = [(r.norm_name, r.variants, r.rows) for r in people.name_variants(df).collect()]
    assert got == [("ann", ["ANN", "Ann", "ann "], 3)]
    hot = {r.name: r.approx_rows for r in people.heavy_hitters(df, 0.2).collect()}
    assert hot == {"UNASSIGNED": 5}


def test_record_linkage_matches_brute_force(spark):
    from snapfeed.operators import linkage

    # People records made up for the test: case, accents, initials, a moved
    # address, a changed phone, and placeholder values that must not link.
    recs = [
        ("snapshot", "s1", "Anna K. Lind", "5551234567", "12 Elm Street"),
        ("feed", "f1", "ANNA LIND", "5551234567", "99 Oak Road"),
        ("feed", "f2", "Anna Lind", "5559999999", "99 Oak Rd."),
        ("snapshot", "s2", "Bo Ek", None, "1 Main St"),
        ("feed", "f3", "bo ek", "5550000000", "1 Main Street"),
        ("snapshot", "s3", "UNASSIGNED", None, "UNKNOWN"),
        ("feed", "f4", "UNASSIGNED", None, "UNKNOWN"),
        ("feed", "f5", "Zoë Brün", "5551112222", None),
        ("snapshot", "s4", "Zoe Brun", "5551112222", None),
        ("feed", "f6", None, None, None),
    ]
    df = spark.createDataFrame(recs, "source string, record_ref string, name string, phone string, address string")
    got = {r.record_ref: r.entity for r in linkage.link_records(df).collect()}
    groups = {}
    for ref, ent in got.items():
        groups.setdefault(ent, set()).add(ref)
    assert sorted(map(sorted, groups.values())) == sorted(
        [["f1", "f2", "s1"], ["f3", "s2"], ["s3"], ["f4"], ["f5", "s4"], ["f6"]]
    )
    assert all(ent == min(members) for ent, members in groups.items())
