"""Reports and jobs that keep the people registry right: against reference SQL and on small made-up rows."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import diff, duck_frame
from snapfeed.operators import erasure, linkage, proposals
from snapfeed.operators.snapshots import AuditError
from snapfeed.plans import registry_reports as rr
from snapfeed.plans import registry_reports_sql as rs

CASES = {
    "people_change_set": (rr.people_change_set, rs.PEOPLE_CHANGE_SET_SQL),
    "feed_spec_proposal": (rr.feed_spec_proposal, rs.FEED_SPEC_PROPOSAL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    path = os.path.join(data_root, folder)
    problem = diff(job(spark, path).toPandas(), duck_frame(path, sql))
    assert problem is None, problem


# ------------------------------------------------------------------ erasure
PEOPLE = [
    ("Ann", 1, "1"), (" ANN\t", 2, "1"), ("Änn", 3, "1"), (None, 4, "1"), ("Bob", 5, "1"), ("Bob", 5, "1"),
    ("Ann", 6, "2"), ("ann", 7, "2"), ("Bob", 8, "30"), (None, 9, "30"),
]


@pytest.fixture()
def people(spark):
    name = f"erasure_{uuid.uuid4().hex[:8]}.people"
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": name.split(".")[0]})
    spark.createDataFrame(PEOPLE, "name string, age int, as_of_date string").write.partitionBy("as_of_date").saveAsTable(name)
    return name


def files_of(spark, name: str) -> dict[str, set[str]]:
    location = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": name}).where("col_name = 'Location'").first()["data_type"]
    root = location.removeprefix("file:")
    return {d: {f for f in os.listdir(f"{root}/{d}") if f.endswith(".parquet")} for d in os.listdir(root) if "=" in d}


def rest(*gone: str) -> Counter:
    return Counter(p for p in PEOPLE if p[0] is None or p[0].strip().lower() not in gone)


def rows_of(spark, name: str) -> Counter:
    return Counter(map(tuple, spark.table(name).select("name", "age", "as_of_date").collect()))


def test_erasure_rewrites_only_versions_that_hold_the_person(spark, people):
    before = files_of(spark, people)
    report = erasure.erase_people(spark, people, spark.createDataFrame([("ann ",), (None,), ("nobody",), ("ann ",)], "name string"))
    assert {tuple(r) for r in report.collect()} == {("1", 6, 2), ("2", 2, 2), ("30", 2, 0)}
    assert rows_of(spark, people) == rest("ann")
    after = files_of(spark, people)
    # No old file of a rewritten version is left, and version 30 keeps its own.
    assert after["as_of_date=30"] == before["as_of_date=30"] and not after["as_of_date=1"] & before["as_of_date=1"]
    assert "as_of_date=2" not in after
    assert [t.name for t in spark.catalog.listTables(people.split(".")[0])] == ["people"]
    erasure.erase_people(spark, people, spark.createDataFrame([("Ann",)], "name string"))
    assert files_of(spark, people) == after


@pytest.mark.parametrize("stopped_after", [0, 1, 2])
def test_a_stopped_erasure_is_finished_by_the_next_run(spark, people, monkeypatch, stopped_after):
    replace = erasure._replace_versions

    def stop(session, name, kept):
        """Stop between a version's removal and its rewriting, after some versions were done."""
        plan = erasure._property(session, kept, erasure.PLAN).split(",")
        monkeypatch.setattr(erasure, "_property", lambda *_: ",".join(plan[:stopped_after]) or "99:0")
        replace(session, name, kept)
        monkeypatch.undo()
        session.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{erasure.PENDING}' = '{kept}')")
        if stopped_after < len(plan):
            session.sql(f"ALTER TABLE {name} DROP PARTITION (as_of_date = '{plan[stopped_after].split(':')[0]}')")
        raise InterruptedError

    monkeypatch.setattr(erasure, "_replace_versions", stop)
    with pytest.raises(InterruptedError):
        erasure.erase_people(spark, people, spark.createDataFrame([("ann",)], "name string"))
    erasure.erase_people(spark, people, spark.createDataFrame([("Änn",)], "name string"))
    assert rows_of(spark, people) == rest("ann", "änn")
    assert erasure.finish_erasure(spark, people) is None


def test_erasure_counts_the_written_rows(spark, people):
    kept = f"{people}_kept"
    spark.table(people).where("as_of_date = '30'").write.partitionBy("as_of_date").saveAsTable(kept)
    spark.sql(f"ALTER TABLE {kept} SET TBLPROPERTIES ('{erasure.PLAN}' = '30:5')")
    with pytest.raises(AuditError):
        erasure._replace_versions(spark, people, kept)


# ---------------------------------------------------------------- proposals
def test_proposal_follows_most_files(spark):
    files = {
        "a1": ["H;20250101", "1;x;2.50", "2;x;1", "T;2;3.50"], "a2": ["H;20250102", "1;;2", "2;y;2", "T;2;4.00"],
        "a3": ["H,;20250103", "1;x;1", "1;x;1"], "b1": ["no header"], "c1": ["H|20250101"],
    }
    lines = spark.createDataFrame([(f, i + 1, x) for f, rows in files.items() for i, x in enumerate(rows)], "file_name string, line_no long, line string")
    listed = spark.createDataFrame([(f, f[0]) for f in [*files, "d1"]], "file_name string, feed_name string")
    got = {r.feed_name: tuple(r)[1:] for r in proposals.propose_specs(listed, lines).collect()}
    assert got == {"a": (";", 2, True, [1, 2, 3], [1, 2, 3], 3), "b": (None, None, False, [], [], None), "c": ("|", 2, False, [], [], None)}


# ------------------------------------------------------------------ masters
def test_master_records_take_the_most_frequent_values(spark):
    linked = spark.createDataFrame(
        [("p", "Ann", "7", "x", 1), ("p", "Ann B", "12", "y", 2), ("p", "ann", None, " Unknown", 2), ("p", None, "7", "x", 9),
         ("q", " unassigned ", "7", "x", 9), ("r", "Cid", "5-5", "UNKNOWN", 1)],
        "entity string, name string, phone string, address string, copies long",
    )
    got = {tuple(r) for r in linkage.master_records(linked).collect()}
    assert got == {("p", "Ann B", 12, "y", 5), ("r", "Cid", None, None, 1)}


def test_every_named_record_counts_once_in_the_masters(spark, sf001):
    from snapfeed.plans.feed_reports import person_records

    linked = linkage.link_records(person_records(spark, sf001)).toPandas()
    named = linked[linked["name"].notna() & ~linked["name"].fillna("").str.strip().str.upper().isin(["", "UNASSIGNED"])]
    wanted = {}
    for person, own in named.groupby("entity"):
        names = own.groupby("name")["copies"].sum()
        best = min(names.items(), key=lambda x: (-x[1], x[0].encode()))[0]
        wanted[person] = (best, own["copies"].sum())
    got = {r.person: (r.name, r.records) for r in rr.people_master_records(spark, sf001).select("person", F.col("name"), "records").collect()}
    assert got == wanted


# -------------------------------------------------------------- change sets
def test_staged_changes_leave_nothing_to_change_once_applied(spark, sf001):
    from snapfeed.operators.snapshots import VersionedTable
    from snapfeed.plans import people_jobs
    from snapfeed.plans.tables import read_table
    from snapfeed.session import new_work_path

    table = VersionedTable(spark, new_work_path(spark, "changes"))
    read_table(spark, sf001, "person_snapshot").write.partitionBy("as_of_date").parquet(table.root)
    extract = read_table(spark, sf001, "person_csv_lines")
    names = [f"changes_{kind}_{uuid.uuid4().hex[:8]}" for kind in ("additions", "corrections")]
    staged = people_jobs.stage_changes(extract, table.read(), *names, "1800000000000").count()
    # Staging the same batch again changes nothing.
    assert people_jobs.stage_changes(extract, table.read(), *names, "1800000000000").count() == staged > 0
    people_jobs.replay_batches(table, spark.table(names[0]), spark.table(names[1]))
    assert table.latest_version() == "1800000000001"
    assert people_jobs.stage_changes(extract, table.read(), *[n + "_later" for n in names], "1800000000002").count() == 0


def test_a_correction_holds_only_what_differs_in_some_row(spark):
    from snapfeed.operators.change_sets import derive_changes

    columns = "name string, age int, address string"
    current = spark.createDataFrame([("Ann", 1, "x"), ("Ann", 1, None), ("Bob", 2, "y"), (None, 3, "z"), ("Cid", None, "w")], columns)
    extract = spark.createDataFrame([("Ann", 1, "x"), ("Bob", 2, None), ("Cid", 5, "w"), ("ann", None, None)], columns)
    got = {tuple(r) for r in derive_changes(extract, current).collect()}
    assert got == {("correction", "Ann", None, "x"), ("correction", "Cid", 5, None), ("addition", "ann", None, None)}


# ------------------------------------------------------------------- access
def test_access_report_compares_names_and_keeps_every_copy(spark):
    from snapfeed.operators import access

    asked = access.asked_people(spark.createDataFrame([(" ÄNN\t",), ("änn",), (None,), (" ",), ("Unassigned",)], "name string"))
    rows = [("Änn", 1), ("Änn", 1), ("Ann", 2), (None, 3), ("", 4), ("UNASSIGNED", 5), ("änn ", None)]
    table = spark.createDataFrame(rows, "name string, id long")
    got = access.records_held(asked, table, "t", F.col("name"), F.array("name", F.col("id").cast("string")), F.col("id"))
    assert Counter((r.person, r.source, r.place, r.line_no, *r.held) for r in got.collect()) == {
        ("änn", "t", "1", None, "Änn", "1"): 2, ("änn", "t", None, None, "änn ", None): 1,
    }
