"""Keyed corrections and appends applied to a snapshot.

A correction row names a person by key (``name`` by default). Its non-NULL
attributes replace the attributes of *every* base row with an equal key;
its NULL attributes keep the base values, so a correction can never set a
value to NULL. NULL keys never match. A correction that matches no base row
is added as a row of its own.

Plan shape. The base (a whole version) is large and may have a hot key
holding a large share of its rows; the corrections are usually small.
Rather than a full outer join, which must shuffle the base by key and cannot
split a hot key, the upsert is three joins that keep the base as the
streamed side:

1. patched rows: ``base LEFT JOIN corrections`` (broadcast when the
   corrections' row count is within bound, so the base is never shuffled;
   otherwise a shuffle join whose skewed base partitions AQE can split),
2. matched keys: distinct keys of ``base LEFT SEMI JOIN corrections``,
   reading only the key column and pre-aggregated before any shuffle,
3. new rows: ``corrections LEFT ANTI JOIN matched keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from snapfeed.session import BROADCAST_MAX_ROWS, bounded_broadcast

_PREFIX = "__corr_"


class DuplicateKeyError(ValueError):
    """Two corrections in one batch name the same key."""


def assert_unique_keys(corrections: DataFrame, keys: Sequence[str]) -> None:
    keys = list(keys)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    dups = corrections.where(not_null).groupBy(*keys).count().where(F.col("count") > 1)
    if not dups.isEmpty():
        example = dups.first()
        raise DuplicateKeyError(f"corrections repeat a key: {example.asDict()}")


def _prepare(corrections: DataFrame, keys: Sequence[str], max_rows: int) -> tuple[DataFrame, bool]:
    renamed = corrections.select(
        *[F.col(c).alias(c if c in keys else _PREFIX + c) for c in corrections.columns]
    )
    return bounded_broadcast(renamed, max_rows)


def _patched_columns(columns: Sequence[str], keys: Sequence[str]) -> list:
    return [F.col(c) if c in keys else F.coalesce(F.col(_PREFIX + c), F.col(c)).alias(c) for c in columns]


def _inserts(base: DataFrame, corr: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Corrections whose key matches no base row (NULL keys included)."""
    keys = list(keys)
    matched = base.select(*keys).join(corr.select(*keys), keys, "left_semi").distinct()
    unmatched = corr.join(matched, keys, "left_anti")
    return unmatched.select(*[F.col(c if c in keys else _PREFIX + c).alias(c) for c in columns])


def apply_corrections(
    base: DataFrame,
    corrections: DataFrame,
    keys: Sequence[str] = ("name",),
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    collapse_copies: bool = False,
    inserted: Observation | None = None,
) -> DataFrame:
    """The complete patched table: every base row (patched where matched) plus new rows.

    With ``collapse_copies`` exact copies of a correction patch a base row once;
    corrections that match nothing are inserted with every copy all the same.
    ``inserted`` observes the number of inserted ``rows`` while the result is written.
    """
    keys = list(keys)
    columns = base.columns
    corr, _ = _prepare(corrections.select(*columns), keys, max_broadcast_rows)
    once = corr.distinct() if collapse_copies else corr
    patched = base.join(once, keys, "left").select(*_patched_columns(columns, keys))
    new = _inserts(base, corr, keys, columns)
    if inserted is not None:
        new = new.observe(inserted, F.count(F.lit(1)).alias("rows"))
    return patched.unionByName(new)


def patch_rows(
    base: DataFrame,
    corrections: DataFrame,
    keys: Sequence[str] = ("name",),
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Only the corrected and new rows.

    One row per pair of a correction and a base row with an equal non-NULL
    key (repeated correction keys multiply rows), plus one row per correction
    that matches nothing. Base rows without a correction are absent.
    """
    keys = list(keys)
    columns = base.columns
    corr, _ = _prepare(corrections.select(*columns), keys, max_broadcast_rows)
    pairs = base.join(corr, keys, "inner").select(*_patched_columns(columns, keys))
    return pairs.unionByName(_inserts(base, corr, keys, columns))
