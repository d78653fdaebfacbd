"""The monthly close of the people registry, against a plain version and through stops."""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter, defaultdict

import pytest

from oracle import duck_frame
from snapfeed.operators.snapshots import AuditError, VersionedTable, VersionError
from snapfeed.plans import monthly_close
from snapfeed.plans.feed_reports_sql import CHECK_TRAILER_SQL, REDELIVERED_FEED_FILES_SQL
from snapfeed.plans.tables import feed_tables, read_table
from snapfeed.session import new_work_path

PEOPLE = "name string, age int, gender string, address string, phone_num long"


def whole(text: str | None, pattern: str, bits: int) -> int | None:
    return int(text) if text and re.fullmatch(pattern, text) and -(2**bits) <= int(text) < 2**bits else None


def plain_close(folder: str, first: int) -> Counter:
    """All new versions, row by row in plain Python; the files that count are found with SQL."""
    report = duck_frame(folder, CHECK_TRAILER_SQL).groupby("file_name")["passed"].all()
    passing = set(report[report].index) - set(duck_frame(folder, REDELIVERED_FEED_FILES_SQL)["file_name"])
    months = defaultdict(list)
    listed = duck_frame(folder, "SELECT file_name, feed_name, strftime(min(delivered_at), '%Y%m') AS month FROM feed_files GROUP BY ALL")
    for f in listed.itertuples():
        if f.file_name in passing and f.feed_name in ("people_full", "people_delta"):
            months[f.month].append((f.feed_name, f.file_name))
    lines = defaultdict(list)
    for f in duck_frame(folder, "SELECT * FROM feed_lines ORDER BY file_name, line_no").itertuples():
        lines[f.file_name].append((f.line_no, f.line.removesuffix("\r")))
    latest = """SELECT name, age::VARCHAR AS age, gender, address, phone_num::VARCHAR AS phone_num FROM person_snapshot
                WHERE as_of_date = (SELECT arg_max(as_of_date, as_of_date::BIGINT) FROM person_snapshot)"""
    people = [[None if v != v else v for v in row] for row in duck_frame(folder, latest).itertuples(index=False)]
    people = [[n, a and int(a), g, s, p and int(p)] for n, a, g, s, p in people]
    out = Counter()
    for number, month in enumerate(sorted(months)):
        newest, unnamed = {}, []
        for feed, file in sorted(months[month], reverse=True):
            for line_no, line in lines[file][1:-1]:
                if not line.strip(" "):
                    continue
                v = [x if x.strip(" ") and x != r"\N" else None for x in line.split("\t" if feed == "people_full" else "|")] + [None] * 9
                if feed == "people_full":
                    people.append([v[1], whole(v[2], "-?[0-9]+", 31), v[3], v[4], whole(v[5], "-?[0-9]+", 63)])
                    continue
                record = [v[1], None, None, v[2], whole(v[3], "[0-9]+", 63)]
                order = (lines[file][0][1][2:10], file, line_no)
                if v[1] is None:
                    unnamed.append(record)
                elif v[1] not in newest or order > newest[v[1]][0]:
                    newest[v[1]] = (order, record)
        known = {p[0] for p in people}
        people = [
            [new if new is not None else old for old, new in zip(p, newest[p[0]][1])] if p[0] in newest else p for p in people
        ] + unnamed + [record for _, record in newest.values() if record[0] not in known]
        out.update((*p, str(first + number)) for p in people)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_plain_version(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    table = VersionedTable(spark, new_work_path(spark, "close"))
    read_table(spark, path, "person_snapshot").write.partitionBy("as_of_date").parquet(table.root)
    names = [f"close_{x}_{uuid.uuid4().hex[:8]}" for x in ("audit", "held")]
    got = monthly_close.close_months(table, *feed_tables(spark, path), "1744675200000", *names)
    assert Counter(map(tuple, got.collect())) == plain_close(path, 1744675200000)


SPEC = """{"feedType": "Delimited", "feedFormat": "Text", "feedLocation": "/landing/%s/", "hasHeader": "Y", "hasTrailer": "Y",
 "headerDateStartIndex": 2, "delimiter": "%s", "trailerCheckConfig": [{"checkType": "COUNT", "columnNumber": 1, "metricValue": 0}],
 "columnCheckConfig": [{"checkType": "NOT NULL", "columnNumber": 1}]}"""

# Made-up deliveries: name, time, body and the count that the trailer claims.
FILES = [
    ("people_full/1", "2025-01-31T23:59:59Z", ["1\tAnn\t30\tf\tx\t5", "2\tAnn\t30\tf\tx\t5"], 2),
    ("people_full/1again", "2025-02-01T00:00:00Z", ["1\tAnn\t30\tf\tx\t5", "2\tAnn\t30\tf\tx\t5"], 2),
    ("people_full/2", "2025-02-02T00:00:00Z", ["3\tBob\t40\tm\ty\t6"], 7),
    ("people_delta/3", "2025-04-01T00:00:00Z", ["1|Ann|z|", "2|Cid|w|7", "3||v|8"], 3),
    ("people_delta/4", "2025-05-01T00:00:00Z", ["1|Cid||9"], 1),
]


@pytest.fixture()
def feeds(spark):
    specs = [(i, f, SPEC % (f, d)) for i, (f, d) in enumerate([("people_full", "\\t"), ("people_delta", "|")])]
    lines = []
    for name, _, body, count in FILES:
        d = "\t" if "full" in name else "|"
        lines += [(f"/landing/{name}", i, x) for i, x in enumerate([f"H{d}20250101", *body, f"T{d}{count}"], 1)]
    files = [(f"/landing/{n}", n.split("/")[0], at) for n, at, _, _ in FILES]
    listing = spark.createDataFrame(files, "file_name string, feed_name string, at string")
    return (
        spark.createDataFrame(specs, "spec_id long, feed_name string, spec_json string"),
        listing.selectExpr("file_name", "feed_name", "CAST(at AS timestamp) AS delivered_at"),
        spark.createDataFrame(lines, "file_name string, line_no long, line string"),
    )


@pytest.fixture()
def registry(spark):
    table = VersionedTable(spark, new_work_path(spark, "close"))
    table.overwrite(spark.createDataFrame([("Dan", 1, "m", "q", 1)], PEOPLE), "50")
    return table


DAN, ANN, NEW_ANN = ("Dan", 1, "m", "q", 1), ("Ann", 30, "f", "x", 5), ("Ann", 30, "f", "z", 5)
CLOSED = {
    "50": [DAN],
    "100": [DAN, ANN, ANN],
    "101": [DAN, NEW_ANN, NEW_ANN, ("Cid", None, None, "w", 7), (None, None, None, "v", 8)],
    "102": [DAN, NEW_ANN, NEW_ANN, ("Cid", None, None, "w", 9), (None, None, None, "v", 8)],
}


def versions_of(table) -> dict:
    table.refresh()
    return {v: Counter(map(tuple, table.read(v).collect())) for v in table.versions()}


def expected(*versions: str) -> dict:
    return {v: Counter(CLOSED[v]) for v in versions}


def test_copies_and_wrong_totals_stay_out_and_months_without_files_give_no_version(spark, registry, feeds):
    audit, held = (f"close_{x}_{uuid.uuid4().hex[:8]}" for x in ("audit", "held"))
    monthly_close.close_months(registry, *feeds, "100", audit, held)
    assert versions_of(registry) == expected("50", "100", "101", "102")
    assert {tuple(r) for r in spark.table(audit).collect()} == {(202501, "100", 3), (202504, "101", 5), (202505, "102", 5)}
    assert [(r.file_name, r.failed_rules) for r in spark.table(held).collect()] == [("/landing/people_full/2", ["COUNT:"])]
    # Run again: nothing is left to close, and nothing is listed twice.
    assert monthly_close.close_months(registry, *feeds, "100", audit, held).count() == 13
    assert spark.table(audit).count() == 3 and spark.table(held).count() == 1


@pytest.mark.parametrize("before_write", [True, False])
def test_a_stopped_close_goes_on_with_the_first_open_month(spark, registry, feeds, monkeypatch, before_write):
    names = [f"close_{x}_{uuid.uuid4().hex[:8]}" for x in ("audit", "held")]
    close = monthly_close.close_month

    def stop(table, records, base, version):
        if version == "101":
            if not before_write:  # the version is there, but its rows were never counted
                table.overwrite(spark.createDataFrame([("half", 1, "m", "q", 1)], PEOPLE), version)
            raise AuditError
        return close(table, records, base, version)

    monkeypatch.setattr(monthly_close, "close_month", stop)
    with pytest.raises(AuditError):
        monthly_close.close_months(registry, *feeds, "100", *names)
    monkeypatch.undo()
    monthly_close.close_months(registry, *feeds, "100", *names)
    assert versions_of(registry) == expected("50", "100", "101", "102")


def test_versions_of_other_jobs_are_not_replaced(spark, registry, feeds):
    registry.overwrite(spark.createDataFrame([("Eve", 1, "f", "q", 1)], PEOPLE), "200")
    with pytest.raises(VersionError):
        monthly_close.close_months(registry, *feeds, "100", *[f"close_{x}_{uuid.uuid4().hex[:8]}" for x in "ab"])
    assert sorted(versions_of(registry)) == ["200", "50"]


def test_lines_are_read_once_for_each_question(spark, registry, feeds):
    specs, files, lines = feeds
    read = spark.sparkContext.accumulator(0)

    def note(row):
        read.add(1)
        return row

    noted = spark.createDataFrame(lines.rdd.map(note), lines.schema)
    monthly_close.close_months(registry, specs, files, noted, "100", *[f"close_{x}_{uuid.uuid4().hex[:8]}" for x in "ab"])
    assert versions_of(registry) == expected("50", "100", "101", "102")
    # Where files end, their ends, their totals, their records; and three times to find and compare copies.
    assert read.value <= 7 * lines.count()
