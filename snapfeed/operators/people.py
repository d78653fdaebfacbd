"""Profiles of the people table: skew, spelling variants, phone clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfeed.functions.text import col_
from snapfeed.session import materialize

_log = logging.getLogger(__name__)


def name_counts(df: DataFrame) -> DataFrame:
    """Rows per exact non-NULL name."""
    return df.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))


def top_names(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` names with most rows (ties by name), ranked, with their share.

    The top-k is a bounded ``orderBy().limit()``, which Spark runs as a
    per-partition top-k; the total row count is one scalar aggregate.
    """
    total = df.count()
    top = name_counts(df).orderBy(F.col("rows").desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "name",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.lit(float(total) if total else float("nan"))).alias("share"),
    )


def normalized_name(c="name"):
    """Name with surrounding white space removed, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", ""))


def name_variants(df: DataFrame) -> DataFrame:
    """Normalised names spelled in two or more distinct raw ways."""
    per_name = name_counts(df).withColumn("norm_name", normalized_name())
    return (
        per_name.groupBy("norm_name")
        .agg(F.array_sort(F.collect_list("name")).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.size("variants") >= 2)
        .select("norm_name", "variants", F.col("rows").cast("bigint").alias("rows"))
    )


def heavy_hitters(df: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Names holding at least ``fraction`` of all rows, with their row counts.

    Counts are exact: the per-name aggregation combines map-side, so even a
    name holding a third of the rows reaches the reducers as one partial
    count per partition.
    """
    total = df.count()
    return name_counts(df).where(F.col("rows") >= F.lit(fraction * total)).select(
        "name", F.col("rows").cast("bigint").alias("approx_rows")
    )


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected groups of nodes in a bipartite node-key graph.

    ``edges`` holds (node, key) pairs; two nodes are connected when they share
    a key. Label propagation: every node starts with itself as label; each
    round a key takes the smallest label among its nodes, a node the smallest
    label among its keys, then one pointer-jumping step (label of the label)
    shortens long chains. Each round is checkpointed, so lineage stays short
    and an executor loss costs one round. No pairs of nodes are ever built:
    a key shared by many nodes is one group in an aggregation. Stops when no
    label changes; ``max_rounds``, if given, raises rather than return an
    unfinished labelling.

    Output: node, label (the smallest node of its group). Nodes without keys
    are not in ``edges``; callers add them as their own groups.
    """
    edges = materialize(edges.select("node", "key").distinct())
    labels = materialize(edges.select("node").distinct().select("node", F.col("node").alias("label")))
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        node_min = edges.join(key_min, "key").groupBy("node").agg(F.min("klabel").alias("nlabel"))
        step = labels.join(node_min, "node", "left").select(
            "node", F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("hop", "label")).alias("label")
        )
        new_labels = materialize(jumped)
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        )
        labels = new_labels
        if changed.isEmpty():
            break
    _log.info("connected components converged in %d rounds", rounds)
    return labels


def linked_groups(edges: DataFrame, contractions: int = 3) -> DataFrame:
    """:func:`connected_components` of the nodes that share a key with another one; the others are left out.

    Meant for many small groups, which leave the graph early. The smallest node of
    a key is its head, and every node follows the smallest of its keys' heads. Only
    heads that a node has several of are still to be connected: they are the nodes
    of the next, smaller graph, and what they share are its keys. What is left after
    some ``contractions`` gets its labels by propagation. ``edges`` are read twice,
    so pass stored ones.
    """
    steps, rest = [], edges
    for _ in range(contractions):
        heads = rest.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
        stars = materialize(rest.join(heads, "key").select("node", "head"))
        step = stars.groupBy("node").agg(F.min("head").alias("parent"), F.max("head").alias("last"))
        steps.append(step.select("node", "parent"))
        torn = step.where("parent < last").select("node")
        rest = materialize(stars.join(torn, "node").select(F.col("head").alias("node"), F.col("node").alias("key")))
        if rest.isEmpty():
            break
    labels = connected_components(rest)
    for step in reversed(steps):
        above = labels.withColumnRenamed("node", "parent")
        labels = step.join(above, "parent", "left").select("node", F.coalesce("label", "parent").alias("label"))
    return labels


def phone_clusters(df: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected groups of names linked by a shared phone number.

    Output: name, cluster (the smallest name of its cluster), size.
    """
    names = df.where(F.col("name").isNotNull()).select(F.col("name").alias("node")).distinct()
    edges = df.where(F.col("name").isNotNull() & F.col("phone_num").isNotNull()).select(
        F.col("name").alias("node"), F.col("phone_num").cast("string").alias("key")
    )
    linked = connected_components(edges, max_rounds)
    labels = names.join(linked, "node", "left").select(
        F.col("node").alias("name"), F.coalesce("label", "node").alias("cluster")
    )
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("name", "cluster", F.col("size").cast("bigint").alias("size"))


def version_summary(df: DataFrame) -> DataFrame:
    """Rows, distinct names and NULL counts per version."""
    return df.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("name").alias("distinct_names"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("address").isNull()).alias("null_address"),
        F.count_if(F.col("phone_num").isNull()).alias("null_phone"),
    )


def approx_names_per_version(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL names per version (HyperLogLog++)."""
    return df.groupBy("as_of_date").agg(F.approx_count_distinct("name", rsd).alias("approx_names"))


def correction_impact(base: DataFrame, corrections: DataFrame) -> DataFrame:
    """What each correction batch would do to ``base``, without writing anything.

    Per batch_version: corrections, matched (corrections whose name matches a
    base row), patched_rows (base rows matched by some correction), inserts
    (corrections matching nothing, NULL names included) and empty
    (corrections whose four attributes are all NULL).
    """
    base_counts = name_counts(base).withColumnRenamed("rows", "base_rows")
    c = corrections.join(base_counts, "name", "left")
    attrs = ["age", "gender", "address", "phone_num"]
    all_null = None
    for a in attrs:
        cond = F.col(a).isNull()
        all_null = cond if all_null is None else all_null & cond
    per_batch = c.groupBy("batch_version").agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count_if(F.col("base_rows").isNotNull()).alias("matched"),
        F.count_if(F.col("base_rows").isNull()).alias("inserts"),
        F.count_if(all_null).alias("empty"),
    )
    patched = (
        c.where(F.col("base_rows").isNotNull())
        .select("batch_version", "name", "base_rows")
        .distinct()
        .groupBy("batch_version")
        .agg(F.sum("base_rows").alias("patched_rows"))
    )
    return per_batch.join(patched, "batch_version", "left").select(
        "batch_version",
        "corrections",
        "matched",
        F.coalesce(F.col("patched_rows"), F.lit(0)).cast("bigint").alias("patched_rows"),
        "inserts",
        "empty",
    )
