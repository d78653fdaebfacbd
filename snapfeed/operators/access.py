"""Collect every record held on people who ask for it, from any number of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.operators.people import normalized_name
from snapfeed.session import bounded_broadcast

#: Names, in compared form, that stand for nobody.
NOBODY = ("", "unassigned")


def asked_people(requests: DataFrame) -> DataFrame:
    """The people whom the column ``name`` of ``requests`` names, each once, as column ``person``.

    Names are compared without outer white space and in lower case. Null and
    blank names and the placeholder for missing names ask for nobody.
    """
    asked = requests.select(normalized_name("name").alias("person")).where(~F.col("person").isin(*NOBODY))
    return bounded_broadcast(asked.distinct())[0]


def records_held(
    asked: DataFrame, table: DataFrame, source: str, name: Column, held: Column, place: Column, line_no: Column | None = None
) -> DataFrame:
    """One row for every row of ``table`` that carries an asked name, repeated rows included.

    Output: person, source, place, line_no (null outside files) and held, the
    record's values as text. These are only put together for the rows found, and
    the table is not shuffled as long as the requests fit a broadcast.
    """
    found = table.withColumn("person", normalized_name(name)).join(asked, "person")
    return found.select(
        "person",
        F.lit(source).alias("source"),
        place.cast("string").alias("place"),
        (F.lit(None) if line_no is None else line_no).cast("bigint").alias("line_no"),
        held.cast("array<string>").alias("held"),
    )
