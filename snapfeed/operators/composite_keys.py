"""Find the smallest sets of columns that identify a feed's records."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.functions.text import field, present_or_null
from snapfeed.session import materialize


def feed_widths(shapes: DataFrame) -> dict[str, int]:
    """The most frequent number of fields in each feed's body lines, of equally frequent ones the greatest.

    ``shapes`` counts the lines (n) by feed_name, file_name and width.
    """
    sizes = shapes.groupBy("feed_name", "width").agg(F.sum("n").alias("n"))
    return {r["feed_name"]: r["width"] for r in sizes.groupBy("feed_name").agg(F.max_by("width", F.struct("n", "width")).alias("width")).collect()}


#: Small column sets are first judged by one in so many of their values.
PARTS = 8

#: A feed's name and a set of its columns.
ColumnSet = tuple[str, frozenset[int]]


def identifying_sets(records: DataFrame, sets: set[ColumnSet], files: dict[str, int], parts: int = 1) -> set[ColumnSet]:
    """Those of the column sets that tell all lines apart in at least half of the feed's files.

    Two lines that agree in all columns settle a file. With ``parts`` only one in so
    many values is compared: a set that is left out is certain then, the others are likely.
    """
    if not sets:
        return set()
    numbered = dict(enumerate(sets))
    rows = [(feed, n, sorted(columns)) for n, (feed, columns) in numbered.items()]
    tried = F.broadcast(records.sparkSession.createDataFrame(rows, "feed_name string, tried int, columns array<int>"))
    chosen = F.xxhash64(F.transform("columns", lambda i: F.col("v")[i - 1])).alias("chosen")
    compared = records.join(tried, "feed_name").select("file", "tried", chosen, "line").where(F.pmod("chosen", F.lit(parts)) == 0)
    alike = compared.groupBy("file", "tried", "chosen").agg(F.min("line").alias("a"), F.max("line").alias("b"))
    clashes = dict(alike.where("a <> b").groupBy("tried").agg(F.count_distinct("file")).collect())
    return {s for n, s in numbered.items() if 2 * clashes.get(n, 0) <= files[s[0]]}


class KeySearch:
    """What is known of one feed's keys: column sets that identify its records, and sets that do not."""

    def __init__(self, width: int):
        self.columns = frozenset(range(1, width + 1))
        self.keys: set[frozenset[int]] = set()
        self.confirmed: set[frozenset[int]] = set()
        self.clashing: set[frozenset[int]] = set()

    def is_open(self, columns: frozenset[int]) -> bool:
        """Not part of a set that fails to identify the records, as then it fails too."""
        return not any(columns <= c for c in self.clashing)

    def largest_open(self) -> set[frozenset[int]]:
        """The largest sets without a key inside that may still identify the records. If there are none, all keys are known."""
        tops = {self.columns}
        for key in self.keys:
            tops = {t for t in tops if not key <= t} | {t - {c} for t in tops if key <= t for c in key}
            tops = {t for t in tops if not any(t < other for other in tops)}
        return {t for t in tops if t and self.is_open(t)}

    def smallest_open(self) -> set[frozenset[int]]:
        """The sets of the fewest columns that may be keys."""
        tops = self.largest_open()
        for size in range(1, len(self.columns) + 1):
            sets = {frozenset(c) for t in tops for c in combinations(sorted(t), size)}
            if found := {s for s in sets if self.is_open(s)}:
                return found
        return set()


def composite_keys(body: DataFrame) -> DataFrame:
    """(feed_name, key_columns): column sets that identify the records of at least half of a feed's files.

    ``body`` has feed_name, file_name and fields. Columns count from 1. Missing
    values equal each other, and lines repeated within a file count once. Each result
    is minimal; a feed whose records nothing tells apart has no row. Lines and values
    are compared by their hashes, and read again for each comparison instead of being stored.

    A quick comparison finds likely keys among the smallest sets left. A full one then
    confirms them, together with the largest sets that have none of them inside: where
    such a set fails to identify the records, so does every set within it. So each
    repetition leaves few sets, and the lines are read a few times for any number of columns.
    """
    shapes = materialize(body.groupBy("feed_name", "file_name", F.size("fields").alias("width")).agg(F.count(F.lit(1)).alias("n")))
    widths = feed_widths(shapes)
    most = max(widths.values(), default=0)
    # A present value is never empty, so an empty text can stand for a missing one.
    values = F.array(*[F.coalesce(present_or_null(field("fields", i + 1)), F.lit("")) for i in range(most)]) if most else F.array().cast("array<string>")
    # As a generated column the fields are split once for each line, not once for each use.
    lines = body.select("feed_name", F.xxhash64("file_name").alias("file"), F.explode(F.array("fields")).alias("fields"))
    # Two lines that differ only in how a value is missing are two records that no column tells apart.
    records = lines.select("feed_name", "file", F.hash("fields").alias("line"), values.alias("v"))
    files = {r["feed_name"]: r["n"] for r in shapes.groupBy("feed_name").agg(F.count_distinct("file_name").alias("n")).collect()}
    searches = {feed: KeySearch(width) for feed, width in widths.items()}
    while any(s.largest_open() or s.keys - s.confirmed for s in searches.values()):
        smallest = {(feed, c) for feed, s in searches.items() for c in s.smallest_open()}
        unsure = {(feed, c) for feed, c in smallest if c not in searches[feed].confirmed}
        failed = unsure - identifying_sets(records, unsure, files, PARTS)
        for feed, columns in smallest:
            (searches[feed].clashing if (feed, columns) in failed else searches[feed].keys).add(columns)
        # Sets of one column more are the next smallest, so only wider ones are compared here.
        size = {feed: len(c) for feed, c in smallest}
        wide = {(feed, c) for feed, s in searches.items() for c in s.largest_open() if len(c) > size[feed] + 1}
        unsure = {(feed, c) for feed, c in wide | {(feed, k) for feed, s in searches.items() for k in s.keys} if c not in searches[feed].confirmed}
        sure = identifying_sets(records, unsure, files)
        for feed, columns in unsure:
            (searches[feed].confirmed if (feed, columns) in sure else searches[feed].clashing).add(columns)
        for s in searches.values():
            s.keys -= s.clashing
    found = [(feed, sorted(k)) for feed, s in searches.items() for k in s.keys]
    return body.sparkSession.createDataFrame(found, "feed_name string, key_columns array<int>")
