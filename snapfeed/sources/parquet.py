"""Parquet output whose schema marks fields as required.

Spark writes a Parquet field as required only when the column is
non-nullable in the plan. A not-null filter does not change nullability, so
each column is wrapped as ``coalesce(when(c IS NULL, raise_error(..)) else c,
typed literal)``: Catalyst then knows the result is never NULL, and a NULL
that slips through fails the write instead of being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEFAULTS = {
    T.StringType: "",
    T.IntegerType: 0,
    T.LongType: 0,
    T.DoubleType: 0.0,
    T.BooleanType: False,
}


def required_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` with every column non-nullable."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        default = _DEFAULTS.get(type(f.dataType))
        if default is None:
            raise TypeError(f"no required-field support for {f.dataType.simpleString()}")
        guarded = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required field {f.name}"))).otherwise(c)
        cols.append(F.coalesce(guarded, F.lit(default).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def sink_parquet_required(df: DataFrame, path: str, schema: T.StructType, compression: str = "snappy") -> None:
    """Write rows as Parquet with all fields required (rows must hold no NULLs)."""
    required_columns(df, schema).write.option("compression", compression).parquet(path)


def complete_rows(df: DataFrame, columns) -> DataFrame:
    cond = None
    for c in columns:
        nn = F.col(c).isNotNull()
        cond = nn if cond is None else cond & nn
    return df.where(cond)


def incomplete_rows(df: DataFrame, columns) -> DataFrame:
    cond = None
    for c in columns:
        n = F.col(c).isNull()
        cond = n if cond is None else cond | n
    return df.where(cond)
