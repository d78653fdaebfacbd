"""Feed check specs: JSON documents parsed inside Spark.

A spec describes one delimited feed::

    {"feedType": "Delimited", "feedFormat": "Text",
     "feedLocation": "/landing/people_full/", "hasHeader": "Y",
     "hasTrailer": "Y", "headerDateStartIndex": 2, "delimiter": "\\t",
     "trailerCheckConfig": [{"checkType": "Count", "columnNumber": 1,
                             "metricValue": 40}, ...],
     "columnCheckConfig": [{"checkType": "NOT NULL", "columnNumber": 1}, ...]}

Specs are parsed with Spark's variant functions, so parsing is a column
expression over the spec table rather than driver-side code. Each spec gets
``valid`` and ``error``: ``'invalid JSON'``, ``'<key> must be specified'`` for
the first absent key in the order above, or ``'<key> is invalid'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule types, matched case-insensitively and reported upper-cased.
CHECK_TYPES = ("COUNT", "SUM", "NOT NULL", "DUP")

_NUMBER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _get(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _absent(x: Column) -> Column:
    return x.isNull() | (_kind(x) == "VOID")


def _str(x: Column) -> Column:
    return F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def _num(x: Column) -> Column:
    return F.when(_kind(x).rlike(_NUMBER_KINDS), F.try_variant_get(x, "$", "double"))


# Top-level keys in the order they are checked, and how each must look.
KEY_ORDER = (
    "feedType",
    "feedFormat",
    "feedLocation",
    "hasHeader",
    "hasTrailer",
    "headerDateStartIndex",
    "delimiter",
    "trailerCheckConfig",
    "columnCheckConfig",
)


def _key_ok(key: str) -> Column:
    """Whether the staged key columns (``s_<key>``, ``n_<key>``, ``t_<key>``) hold a valid value."""
    text, num, kind = F.col(f"s_{key}"), F.col(f"n_{key}"), F.col(f"t_{key}")
    yn = F.array(F.lit("Y"), F.lit("N"))
    checks = {
        "feedType": text == "Delimited",
        "feedFormat": text == "Text",
        "feedLocation": text.isNotNull(),
        "hasHeader": F.array_contains(yn, text),
        "hasTrailer": F.array_contains(yn, text),
        "headerDateStartIndex": num >= 0,
        "delimiter": F.length(text) > 0,
        "trailerCheckConfig": kind.startswith("ARRAY"),
        "columnCheckConfig": kind.startswith("ARRAY"),
    }
    return F.coalesce(checks[key], F.lit(False))


def _rule_error(list_key: str):
    def err(e: Column) -> Column:
        ct = _get(e, "checkType")
        cn = _get(e, "columnNumber")
        ct_ok = F.array_contains(F.array(*[F.lit(c) for c in CHECK_TYPES]), F.upper(_str(ct)))
        return (
            F.when(~_kind(e).startswith("OBJECT"), F.lit(f"{list_key} is invalid"))
            .when(_absent(ct), F.lit("checkType must be specified"))
            .when(~F.coalesce(ct_ok, F.lit(False)), F.lit("checkType is invalid"))
            .when(_absent(cn), F.lit("columnNumber must be specified"))
            .when(~F.coalesce(_num(cn) >= 1, F.lit(False)), F.lit("columnNumber is invalid"))
        )

    return err


def _first_rule_error(v: Column, list_key: str) -> Column:
    arr = F.try_variant_get(v, f"$.{list_key}", "array<variant>")
    errors = F.filter(F.transform(arr, _rule_error(list_key)), lambda x: x.isNotNull())
    return F.try_element_at(errors, F.lit(1))


def parse_specs(specs: DataFrame) -> DataFrame:
    """Parse ``spec_json`` into typed columns plus ``valid`` and ``error``.

    Output columns: spec_id, feed_name, valid, error, feed_location,
    has_header, has_trailer, header_date_offset, delimiter, trailer_rules
    (array of k, check_type, column_number, metric) and column_rules (array of
    check_type, column_number).

    Parsing is staged: the JSON is parsed once, each key is extracted once,
    and the checks read those columns, which keeps the expressions small.
    """
    parsed = specs.select("spec_id", "feed_name", F.try_parse_json(F.col("spec_json")).alias("v"))
    v = F.col("v")
    keyed = parsed.select(
        "spec_id",
        "feed_name",
        "v",
        _kind(v).alias("t_spec"),
        *[_get(v, k).alias(f"k_{k}") for k in KEY_ORDER],
    )
    typed = keyed.select(
        "*",
        *[_kind(F.col(f"k_{k}")).alias(f"t_{k}") for k in KEY_ORDER],
        *[_str(F.col(f"k_{k}")).alias(f"s_{k}") for k in KEY_ORDER],
        *[_num(F.col(f"k_{k}")).alias(f"n_{k}") for k in KEY_ORDER],
    )
    error: Column = F.when(~F.coalesce(F.col("t_spec").startswith("OBJECT"), F.lit(False)), F.lit("invalid JSON"))
    for key in KEY_ORDER:
        absent = F.col(f"k_{key}").isNull() | (F.col(f"t_{key}") == "VOID")
        error = error.when(absent, F.lit(f"{key} must be specified"))
        error = error.when(~_key_ok(key), F.lit(f"{key} is invalid"))
    for list_key in ("trailerCheckConfig", "columnCheckConfig"):
        rule_err = _first_rule_error(v, list_key)
        error = error.when(rule_err.isNotNull(), rule_err)

    trailer = F.try_variant_get(F.col("k_trailerCheckConfig"), "$", "array<variant>")
    column = F.try_variant_get(F.col("k_columnCheckConfig"), "$", "array<variant>")
    trailer_rules = F.transform(
        trailer,
        lambda e, i: F.struct(
            (i + 1).alias("k"),
            F.upper(_str(_get(e, "checkType"))).alias("check_type"),
            _num(_get(e, "columnNumber")).cast("int").alias("column_number"),
            F.try_variant_get(e, "$.metricValue", "decimal(38,6)").alias("metric"),
        ),
    )
    column_rules = F.transform(
        column,
        lambda e: F.struct(
            F.upper(_str(_get(e, "checkType"))).alias("check_type"),
            _num(_get(e, "columnNumber")).cast("int").alias("column_number"),
        ),
    )
    return typed.select(
        "spec_id",
        "feed_name",
        error.isNull().alias("valid"),
        error.alias("error"),
        F.col("s_feedLocation").alias("feed_location"),
        (F.col("s_hasHeader") == "Y").alias("has_header"),
        (F.col("s_hasTrailer") == "Y").alias("has_trailer"),
        F.col("n_headerDateStartIndex").cast("int").alias("header_date_offset"),
        F.col("s_delimiter").alias("delimiter"),
        trailer_rules.alias("trailer_rules"),
        column_rules.alias("column_rules"),
    )


def parsed_specs(specs: DataFrame) -> DataFrame:
    """:func:`parse_specs`, evaluated once into a checkpoint.

    Specs are configuration (one row per feed); jobs read the parsed table in
    several branches, and a checkpoint keeps the large parsing expressions
    from being planned and compiled again in each of them.
    """
    from snapfeed.session import materialize

    return materialize(parse_specs(specs))


def spec_validation(specs: DataFrame) -> DataFrame:
    """One row per spec: whether it is usable, and the first problem if not."""
    return parse_specs(specs).select("spec_id", "feed_name", "valid", "error")



def _same_rule(a: Column, b: Column) -> Column:
    return (a["check_type"] == b["check_type"]) & (
        (a["check_type"] == "COUNT") | (a["column_number"] == b["column_number"])
    )


def rule_list(parsed: DataFrame) -> Column:
    """The distinct rules of one spec as an array, computed row by row (no shuffle).

    Trailer rules come first and count only when the feed has a trailer; a
    rule repeated in either list keeps its first occurrence.
    """
    trailer = F.transform(
        F.when(F.col("has_trailer"), F.col("trailer_rules")).otherwise(F.array().cast(parsed.schema["trailer_rules"].dataType)),
        lambda r: F.struct(
            F.lit("trailer").alias("source"),
            r["k"].alias("k"),
            r["check_type"].alias("check_type"),
            F.when(r["check_type"] != "COUNT", r["column_number"]).alias("column_number"),
            r["metric"].alias("metric"),
        ),
    )
    column = F.transform(
        F.col("column_rules"),
        lambda r: F.struct(
            F.lit("column").alias("source"),
            F.lit(None).cast("int").alias("k"),
            r["check_type"].alias("check_type"),
            F.when(r["check_type"] != "COUNT", r["column_number"]).alias("column_number"),
            F.lit(None).cast("decimal(38,6)").alias("metric"),
        ),
    )
    both = F.concat(trailer, column)
    return F.filter(
        both,
        lambda r, i: ~F.exists(F.slice(both, F.lit(1), i), lambda prev: _same_rule(prev, r)),
    )


def spec_rules(parsed: DataFrame) -> DataFrame:
    """One row per distinct rule of each valid spec.

    Columns: spec_id, source ('trailer' or 'column'), k (1-based position in
    the trailer list), check_type, column_number (NULL for COUNT), metric.
    """
    return parsed.select("spec_id", F.explode(rule_list(parsed)).alias("r")).select(
        "spec_id", "r.source", "r.k", "r.check_type", F.col("r.column_number").cast("int").alias("column_number"), "r.metric"
    )


def needed_columns(parsed: DataFrame) -> DataFrame:
    """(spec_id, cols): the distinct column numbers each spec's column and SUM rules read."""
    rules = rule_list(parsed)
    cols = F.array_distinct(
        F.transform(F.filter(rules, lambda r: r["check_type"] != "COUNT"), lambda r: r["column_number"].cast("int"))
    )
    return parsed.select("spec_id", cols.alias("cols"))
