"""Suggest known names for unknown ones that differ by case, outer white space or one slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.operators.people import normalized_name


def _shortened(form: Column) -> Column:
    """Hashes of a text and of the text without each one of its characters.

    Two texts within one insertion, removal or replacement share at least one.
    """
    cuts = F.transform(
        F.sequence(F.lit(0), F.length(form)),
        lambda i: F.when(i == 0, form).otherwise(F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form)))),
    )
    return F.array_distinct(F.transform(cuts, lambda c: F.xxhash64(c)))


def suggest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(name, suggestion, edits): every known name within one edit of each unknown one.

    Both inputs have a column ``name``; nulls and unknown names that are known
    after all are left out. Names are compared without outer white space and in
    lower case: edits is 0 where they are then equal, else 1.
    """
    given = lambda df: df.where("name is not null").select("name").distinct()
    known, unknown = given(known), given(unknown).join(given(known), "name", "left_anti")
    forms = lambda df: df.select(normalized_name("name").alias("form")).distinct().withColumn("cut", F.explode(_shortened(F.col("form"))))
    near = forms(unknown).join(forms(known).withColumnRenamed("form", "other"), "cut").select("form", "other").distinct()
    near = near.withColumn("edits", F.levenshtein("form", "other")).where("edits <= 1")
    named = unknown.withColumn("form", normalized_name("name"))
    suggested = known.select(F.col("name").alias("suggestion"), normalized_name("name").alias("other"))
    return named.join(near, "form").join(suggested, "other").select("name", "suggestion", "edits")
