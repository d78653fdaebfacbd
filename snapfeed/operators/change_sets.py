"""Derive the additions and corrections that a new extract of people brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.session import bounded_broadcast

ADDITION = "addition"
CORRECTION = "correction"


def newest_per_name(rows: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """Of the rows with the same name, the one that comes last in ``order``; rows without a name go."""
    newest = rows.where("name is not null").groupBy("name").agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("r"))
    return newest.select("r.*")


def derive_changes(extract: DataFrame, current: DataFrame) -> DataFrame:
    """The changes that bring ``current`` up to date with ``extract``, which names each person once.

    Output: kind and the columns of ``extract``. A name that ``current`` lacks is an
    addition. For a known name an attribute has changed if the extract has a value and
    some row of that name holds another one or none; a correction carries the changed
    attributes and nulls for the rest. People without a change are absent, so once the
    changes have been applied there are none left.
    """
    attributes = [c for c in extract.columns if c != "name"]
    extract, _ = bounded_broadcast(extract)
    new = extract.select("name", F.struct(*attributes).alias("new"))
    differs = [
        F.bool_or(F.col(f"new.{c}").isNotNull() & ~F.col(f"new.{c}").eqNullSafe(F.col(c))).alias(c) for c in attributes
    ]
    # Flags combine within each task, so a name with very many rows costs no more than its scan.
    known = current.select("name", *attributes).join(new, "name").groupBy("name").agg(*differs)
    known = known.select("name", F.struct(*attributes).alias("changed"))
    judged = new.join(known, "name", "left")
    added = F.col("changed").isNull()
    any_change = F.greatest(*[F.col(f"changed.{c}") for c in attributes])
    return judged.where(added | any_change).select(
        F.when(added, ADDITION).otherwise(CORRECTION).alias("kind"),
        "name",
        *[F.when(added | F.col(f"changed.{c}"), F.col(f"new.{c}")).alias(c) for c in attributes],
    )
