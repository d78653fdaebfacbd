"""Find files that were delivered again, unchanged or with some lines changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapfeed.session import bounded_broadcast, materialize


def exact_redeliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files delivered again under another name with exactly the same content.

    Output: feed_name, file_name and original_file, the earliest of the group.
    Files are grouped by a content fingerprint (line count, total length and
    two independent order-sensitive hashes of (line_no, line)), then every
    candidate is verified line by line against its group's original, so the
    result is exact. No file's content is ever gathered into one row.
    """
    files = files.select("file_name", "feed_name", "delivered_at")
    lines = lines.select("file_name", "line_no", "line")
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.length("line")).alias("len"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("h2"),
    )
    fp = files.join(prints, "file_name")
    key = ["feed_name", "n", "len", "h1", "h2"]
    originals = fp.groupBy(*key).agg(
        F.min(F.struct("delivered_at", "file_name")).alias("first"),
        F.count(F.lit(1)).alias("group_size"),
    ).where(F.col("group_size") > 1)
    candidates = fp.join(originals, key).where(F.col("file_name") != F.col("first.file_name")).select(
        "feed_name", "file_name", F.col("first.file_name").alias("original_file"), "n"
    )
    cand_b, _ = bounded_broadcast(candidates)
    # Verify: every line of the candidate equals the original's line at the same position.
    mine = lines.join(cand_b.select("file_name", "original_file"), "file_name")
    # Only the originals' lines are needed on the other side.
    originals_b = cand_b.select(F.col("original_file").alias("file_name")).distinct()
    theirs = lines.join(originals_b, "file_name", "left_semi").select(
        F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("orig_line")
    )
    matched = (
        mine.join(theirs, ["original_file", "line_no"])
        .where(F.col("line") == F.col("orig_line"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("same"))
    )
    return cand_b.join(matched, "file_name").where(F.col("same") == F.col("n")).select(
        "feed_name", "file_name", "original_file"
    )


def similar_files(files: DataFrame, content: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of a feed's files whose common lines make up ``percent`` of the larger file.

    ``files`` has file_name, feed_name and delivered_at, ``content`` file_name and
    line; repeated lines count once. Output: earlier_file, later_file, feed_name,
    common, removed (lines only in the earlier file) and added.

    Such files must share one of their rarest lines: of n lines, the
    n - ceil(n percent / 100) + 1 that the fewest files hold. Only files that meet
    on one of these are compared in full, so lines that all files hold cost nothing.
    """
    # Files travel as numbers and lines as digests that tell feeds apart; texts are read once and never moved.
    numbered, _ = bounded_broadcast(files.select("file_name", "feed_name").distinct().withColumn("file", F.monotonically_increasing_id()))
    digest = F.unhex(F.md5(F.concat_ws("\n", "feed_name", "line"))).alias("line")
    holders = content.join(numbered, "file_name").select("file", digest).groupBy("line").agg(F.array_sort(F.collect_set("file")).alias("files"))
    # Lines that the same files hold are only counted: what follows costs by the number of such groups, not of lines.
    groups = materialize(holders.groupBy("files").agg(F.count(F.lit(1)).alias("n")))
    ranked = groups.select("files", "n", F.size("files").alias("held"), F.explode("files").alias("file"))
    # How many of a file's lines are held by one file, by two and so on: the rarest lines end within one of these steps.
    steps = ranked.groupBy("file", "held").agg(F.sum("n").alias("n"))
    rarer = Window.partitionBy("file").orderBy("held").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("size", F.sum("n").over(Window.partitionBy("file"))).withColumn("before", F.coalesce(F.sum("n").over(rarer), F.lit(0)))
    rarest = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    limits, _ = bounded_broadcast(steps.where(F.col("before") < rarest).groupBy("file", "size").agg(F.max("held").alias("limit")))
    # A line that one file holds leads to no other.
    telling = lambda rows, name: rows.join(limits, "file").where(F.col("held") <= F.col("limit")).withColumn(name, F.struct("file", "size")).drop("file", "size", "limit")
    enough = lambda n: 100 * n >= percent * F.greatest("a.size", "b.size")
    others = telling(ranked.where("held > 1"), "a").select("a", "held", F.explode("files").alias("file")).where(F.col("a.file") < F.col("file"))
    met = telling(others, "b").where(enough(F.least("a.size", "b.size")))
    pairs, _ = bounded_broadcast(met.select("a", "b").distinct())

    both = ranked.join(pairs, F.col("file") == F.col("a.file")).where(F.array_contains("files", F.col("b.file")))
    counted = both.groupBy("a", "b").agg(F.sum("n").alias("common")).where(enough(F.col("common")))
    for x in ("a", "b"):
        named = numbered.select(F.col("file").alias("number"), F.col("file_name").alias("name"))
        counted = counted.join(named, F.col(f"{x}.file") == F.col("number")).withColumn(x, F.struct(F.col("name").alias("file_name"), f"{x}.size")).drop("number", "name")
    when = lambda name: files.select(F.col("file_name").alias(f"{name}_name"), F.struct("delivered_at", "file_name").alias(f"{name}_at"), "feed_name")
    dated = counted.join(when("a"), F.col("a.file_name") == F.col("a_name")).join(when("b").drop("feed_name"), F.col("b.file_name") == F.col("b_name"))
    ordered = F.col("a_at") <= F.col("b_at")
    early, late = (F.when(ordered, F.col(x)).otherwise(F.col(y)) for x, y in (("a", "b"), ("b", "a")))
    return dated.select(
        early["file_name"].alias("earlier_file"), late["file_name"].alias("later_file"), "feed_name", "common",
        (early["size"] - F.col("common")).alias("removed"), (late["size"] - F.col("common")).alias("added"),
    )
