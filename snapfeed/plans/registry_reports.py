"""Reports that hold feeds, contacts and corrections against the people registry, and learn from them.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Only
:func:`people_change_set` writes: the changes it finds go to staging tables.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.functions.text import field, parent_dir_name, parse_integer, present_or_null, split_literal
from snapfeed.operators import access, composite_keys, linkage, proposals, suggestions
from snapfeed.operators.feeds import STANDARD_LAYOUTS, clean_lines, layouts_frame, standard_body
from snapfeed.operators.snapshots import VERSION_COLUMN
from snapfeed.plans.feed_reports import person_records
from snapfeed.plans.people_jobs import DATA_COLUMNS, stage_changes
from snapfeed.plans.people_reports import latest_rows
from snapfeed.plans.tables import read_table


def feed_spec_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed check spec for every feed, from the files it delivered."""
    return proposals.propose_specs(read_table(spark, data_dir, "feed_files"), clean_lines(read_table(spark, data_dir, "feed_lines")))


def people_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One best-attested record for each person whom snapshot, feeds and contacts describe."""
    return linkage.master_records(linkage.link_records(person_records(spark, data_dir)))


def correction_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known people for each name in corrections and contacts that the registry lacks."""
    bearers = [
        read_table(spark, data_dir, table).select("name", F.lit(int(table == "person_corrections")).alias("c"), F.lit(int(table == "contact_records")).alias("k"))
        for table in ("person_corrections", "contact_records")
    ]
    rows = bearers[0].unionAll(bearers[1]).groupBy("name").agg(F.sum("c").alias("corrections"), F.sum("k").alias("contacts"))
    return suggestions.suggest_names(rows, latest_rows(read_table(spark, data_dir, "person_snapshot"))).join(rows, "name")


def feed_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest column sets that identify each feed's records."""
    _, body = standard_body(clean_lines(read_table(spark, data_dir, "feed_lines")), layouts_frame(spark), skip_blank=True)
    return composite_keys.composite_keys(body)


def people_change_set(
    spark: SparkSession, data_dir: str, table_prefix: str | None = None, batch_version: str | None = None
) -> DataFrame:
    """What the raw people extract changes against the latest snapshot version, staged as two change batches.

    Additions go to the catalog table ``<prefix>_additions`` and corrections to
    ``<prefix>_corrections``; the batch is named by the present time unless given.
    """
    prefix = table_prefix or f"people_changes_{uuid.uuid4().hex[:10]}"
    current = latest_rows(read_table(spark, data_dir, "person_snapshot"))
    batch = batch_version or str(int(time.time() * 1000))
    return stage_changes(read_table(spark, data_dir, "person_csv_lines"), current, f"{prefix}_additions", f"{prefix}_corrections", batch)


#: The feeds whose records name a person, always in the second field.
NAMED_FEEDS = ("people_full", "people_delta", "phone_book", "legacy_extract")


def people_access_report(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Everything held on the people named in ``requests``: all versions, staged changes, contacts, extracts and feeds.

    Values are given as stored, fields of files as text between delimiters. Headers and
    trailers have a date or a count where records have the name, so they match nobody.
    """
    asked = access.asked_people(requests)
    texts = lambda columns: F.array(*[F.col(c).cast("string") for c in columns])
    found = [
        access.records_held(asked, read_table(spark, data_dir, table), table, F.col("name"), texts(columns), F.col(place))
        for table, columns, place in (
            ("person_snapshot", DATA_COLUMNS, VERSION_COLUMN),
            ("person_additions", DATA_COLUMNS, "batch_version"),
            ("person_corrections", DATA_COLUMNS, "batch_version"),
            ("contact_records", ["name", "phone_num", "address"], "contact_id"),
        )
    ]
    extracts = clean_lines(read_table(spark, data_dir, "person_csv_lines"))
    feeds = clean_lines(read_table(spark, data_dir, "feed_lines"))
    files = [("person_csv_lines", extracts, ",", 1)]
    files += [("feed_lines", feeds.where(parent_dir_name("file_name") == feed), STANDARD_LAYOUTS[feed].delimiter, 2) for feed in NAMED_FEEDS]
    for table, lines, delimiter, name_at in files:
        fields = split_literal("line", delimiter)
        found.append(access.records_held(asked, lines, table, field(fields, name_at), fields, F.col("file_name"), F.col("line_no")))
    return reduce(DataFrame.unionByName, found)
