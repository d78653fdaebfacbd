"""Feed structure and integrity checks on small hand-built files."""

from __future__ import annotations

import datetime as dt
import json

from snapfeed.operators import checks
from snapfeed.operators.specs import spec_validation

SPEC = {
    "feedType": "Delimited", "feedFormat": "Text", "feedLocation": "/in/f/", "hasHeader": "Y",
    "hasTrailer": "Y", "headerDateStartIndex": 2, "delimiter": ",",
    "trailerCheckConfig": [{"checkType": "Count", "columnNumber": 1, "metricValue": 1},
                           {"checkType": "sum", "columnNumber": 2, "metricValue": 5}],
    "columnCheckConfig": [{"checkType": "NOT NULL", "columnNumber": 2}, {"checkType": "not null", "columnNumber": 2},
                          {"checkType": "DUP", "columnNumber": 1}],
}

# (name, content) of each file; content is split on "\n" into lines.
FILES = {
    "normal": "H,20240131\n1,5\nT,1\n",
    "crlf": "H,20240131\r\n1,5\r\nT,1",
    "nobody": "H,20240131\nT,0\n",
    "zero": "",
    "header_only": "H,20240131\n",
    "blank_body": "H,20240131\n\n1,5\nT,2\n",
    "body_is_trailer": "H,20240131\nT,1\nT,1\n",
    "bad_numbers": "H,20240131\n1,abc\n2\nT,2\n",
}


def _lines(content: str) -> list[str]:
    if content == "":
        return []
    parts = content.split("\n")
    return parts[:-1] if content.endswith("\n") else parts


def _tables(spark):
    files, lines = [], []
    for name, content in FILES.items():
        path = f"/in/f/{name}.csv"
        files.append((path, "f", dt.datetime(2024, 2, 1), len(content)))
        lines += [(path, i + 1, line) for i, line in enumerate(_lines(content))]
    specs = spark.createDataFrame([(1, "f", json.dumps(SPEC))], "spec_id long, feed_name string, spec_json string")
    f = spark.createDataFrame(files, "file_name string, feed_name string, delivered_at timestamp, byte_size long")
    ln = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    return specs, f, ln


def _report(spark, totals_from):
    specs, files, lines = _tables(spark)
    rows = checks.integrity_report(specs, files, lines, totals_from).collect()
    return {(r.file_name.split("/")[-1][:-4], r.check_type, r.column_number): r for r in rows}


def test_structure_of_odd_files(spark):
    specs, files, lines = _tables(spark)
    from snapfeed.operators.feeds import clean_lines, line_counts, trailers
    from snapfeed.operators.specs import parse_specs

    counts = {r[0].split("/")[-1][:-4]: r[1] for r in line_counts(files, lines).collect()}
    assert counts == {"normal": 3, "crlf": 3, "nobody": 2, "zero": 0, "header_only": 1,
                      "blank_body": 4, "body_is_trailer": 3, "bad_numbers": 4}
    last = {r[0].split("/")[-1][:-4]: r[1] for r in trailers(files, lines).collect()}
    assert last["crlf"] == "T,1" and last["zero"] is None and last["header_only"] == "H,20240131"
    info = checks.feed_file_info(parse_specs(specs), files, clean_lines(lines)).collect()
    n_body = {r.file_name.split("/")[-1][:-4]: r.n_body for r in info}
    assert n_body == {"normal": 1, "crlf": 1, "nobody": 0, "zero": 0, "header_only": 0,
                      "blank_body": 2, "body_is_trailer": 1, "bad_numbers": 2}
    assert {r.header_date for r in info if r.n_lines} == {dt.date(2024, 1, 31)}


def test_rules_from_trailer_totals(spark):
    rep = _report(spark, "trailer")
    assert rep[("normal", "COUNT", None)].passed
    assert rep[("crlf", "SUM", 2)].passed is False  # the trailer has no second total
    assert rep[("nobody", "COUNT", None)].passed
    assert rep[("zero", "COUNT", None)].expected is None and rep[("zero", "COUNT", None)].passed is False
    sums = rep[("bad_numbers", "SUM", 2)]
    assert (sums.actual, sums.n_invalid, sums.passed) == (0, 1, False)
    assert rep[("bad_numbers", "NOT NULL", 2)].actual == 1
    assert rep[("blank_body", "NOT NULL", 2)].actual == 1
    assert rep[("body_is_trailer", "DUP", 1)].actual == 0
    # Repeated rules collapse into one row per file.
    assert sum(1 for k in rep if k[0] == "normal") == 4


def test_rules_from_spec_totals(spark):
    rep = _report(spark, "spec")
    assert rep[("normal", "COUNT", None)].expected == 1 and rep[("normal", "COUNT", None)].passed
    assert rep[("normal", "SUM", 2)].expected == 5 and rep[("normal", "SUM", 2)].passed
    assert rep[("zero", "SUM", 2)].actual == 0 and rep[("zero", "SUM", 2)].passed is False


def test_spec_errors_name_the_key(spark):
    # Specs made up for the test, each broken in one way.
    base = dict(SPEC)
    broken = {
        1: "{not json",
        2: json.dumps({k: v for k, v in base.items() if k != "delimiter"}),
        3: json.dumps({**base, "hasTrailer": "maybe"}),
        4: json.dumps({**base, "columnCheckConfig": [{"checkType": "RANGE", "columnNumber": 1}]}),
        5: json.dumps({**base, "trailerCheckConfig": [{"checkType": "Count", "columnNumber": 0}]}),
        6: json.dumps({**base, "columnCheckConfig": [{"columnNumber": 1}]}),
        7: json.dumps(base),
        8: json.dumps({**base, "trailerCheckConfig": [], "columnCheckConfig": []}),
        9: json.dumps({k: v for k, v in base.items() if k not in ("feedType", "delimiter")}),
    }
    df = spark.createDataFrame([(k, "f", v) for k, v in broken.items()], "spec_id long, feed_name string, spec_json string")
    got = {r.spec_id: (r.valid, r.error) for r in spec_validation(df).collect()}
    assert got == {
        1: (False, "invalid JSON"),
        2: (False, "delimiter must be specified"),
        3: (False, "hasTrailer is invalid"),
        4: (False, "checkType is invalid"),
        5: (False, "columnNumber is invalid"),
        6: (False, "checkType must be specified"),
        7: (True, None),
        8: (True, None),
        9: (False, "feedType must be specified"),
    }


def test_plan_has_no_python_udf(spark):
    specs, files, lines = _tables(spark)
    df = checks.integrity_report(specs, files, lines, "trailer")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_redelivered_files_are_verified_line_by_line(spark, tmp_path):
    from snapfeed.plans.feed_reports import redelivered_feed_files

    # Deliveries made up for the test: an exact resend, a resend with one
    # changed line, a resend of a CRLF file and a file in another feed.
    files = [
        ("/l/a/one.txt", "a", dt.datetime(2025, 1, 1), 10),
        ("/l/a/one_resend.txt", "a", dt.datetime(2025, 1, 3), 10),
        ("/l/a/one_again.txt", "a", dt.datetime(2025, 1, 2), 10),
        ("/l/a/one_changed.txt", "a", dt.datetime(2025, 1, 4), 10),
        ("/l/b/one.txt", "b", dt.datetime(2025, 1, 1), 10),
        ("/l/a/crlf.txt", "a", dt.datetime(2025, 1, 1), 10),
        ("/l/a/crlf_resend.txt", "a", dt.datetime(2025, 1, 2), 10),
        ("/l/a/empty.txt", "a", dt.datetime(2025, 1, 1), 0),
        ("/l/a/empty2.txt", "a", dt.datetime(2025, 1, 2), 0),
    ]
    body = ["H,20250101", "1,x", "2,y", "T,2"]
    lines = []
    for name in ("/l/a/one.txt", "/l/a/one_resend.txt", "/l/a/one_again.txt", "/l/b/one.txt"):
        lines += [(name, i + 1, t) for i, t in enumerate(body)]
    lines += [("/l/a/one_changed.txt", i + 1, t if i != 2 else "2,z") for i, t in enumerate(body)]
    lines += [(n, i + 1, t + "\r") for n in ("/l/a/crlf.txt", "/l/a/crlf_resend.txt") for i, t in enumerate(body)]
    d = tmp_path / "data"
    d.mkdir()
    spark.createDataFrame(files, "file_name string, feed_name string, delivered_at timestamp, byte_size long") \
        .write.parquet(str(d / "feed_files.parquet"))
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(str(d / "feed_lines.parquet"))
    got = sorted(tuple(r) for r in redelivered_feed_files(spark, str(d)).collect())
    assert got == [
        ("a", "/l/a/crlf_resend.txt", "/l/a/crlf.txt"),
        ("a", "/l/a/one_again.txt", "/l/a/one.txt"),
        ("a", "/l/a/one_resend.txt", "/l/a/one.txt"),
    ]


def test_report_from_real_files_does_not_depend_on_split_size(spark, tmp_path):
    from snapfeed.sources.delimited import list_files, read_lines

    landing = tmp_path / "in" / "f"
    landing.mkdir(parents=True)
    for name, content in FILES.items():
        (landing / f"{name}.csv").write_bytes(content.encode())
    # A larger file so that small splits cut it into many pieces.
    big = ["H,20240131"] + [f"{i},{i % 7}" for i in range(1, 400)] + ["T,399,1197"]
    (landing / "big.csv").write_text("\n".join(big) + "\n")
    spec = dict(SPEC, feedLocation=str(landing.parent) + "/")
    specs = spark.createDataFrame([(1, "f", json.dumps(spec))], "spec_id long, feed_name string, spec_json string")

    def report(split_bytes):
        old = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        try:
            files = list_files(spark, str(landing))
            lines = read_lines(spark, str(landing))
            rows = checks.integrity_report(specs, files, lines, "trailer").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        return sorted((r.file_name, r.check_type, r.column_number, r.expected, r.actual, r.n_invalid, r.passed)
                      for r in rows)

    small, default = report(64), report(128 * 1024 * 1024)
    assert small == default
    big_rows = {(r[1], r[2]): r for r in default if r[0].endswith("big.csv")}
    assert big_rows[("COUNT", None)][4] == 399 and big_rows[("COUNT", None)][6]
    assert big_rows[("SUM", 2)][4] == 1197 and big_rows[("SUM", 2)][6]
    zero = [r for r in default if r[0].endswith("zero.csv")]
    assert zero and all(not r[6] or r[1] != "COUNT" for r in zero)


def test_feed_without_header_counts_every_line_but_the_trailer(spark):
    from snapfeed.operators.feeds import clean_lines
    from snapfeed.operators.specs import parse_specs

    spec = dict(SPEC, hasHeader="N")
    specs = spark.createDataFrame([(1, "f", json.dumps(spec))], "spec_id long, feed_name string, spec_json string")
    files = spark.createDataFrame(
        [("/in/f/a.csv", "f", dt.datetime(2024, 2, 1), 9)],
        "file_name string, feed_name string, delivered_at timestamp, byte_size long",
    )
    lines = spark.createDataFrame(
        [("/in/f/a.csv", 1, "1,5"), ("/in/f/a.csv", 2, "2,6"), ("/in/f/a.csv", 3, "T,2,11")],
        "file_name string, line_no long, line string",
    )
    info = checks.feed_file_info(parse_specs(specs), files, clean_lines(lines)).first()
    assert info.n_body == 2 and info.header_date is None
    rep = {(r.check_type, r.column_number): r for r in checks.integrity_report(specs, files, lines, "trailer").collect()}
    assert rep[("COUNT", None)].actual == 2 and rep[("COUNT", None)].passed
    assert rep[("SUM", 2)].actual == 11 and rep[("SUM", 2)].passed
