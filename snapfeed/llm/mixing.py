"""Mix sources to target weights by proportionate-fair scheduling.

Every source delivers its documents in blocks. With weight w, its k-th block may
not start before slot floor((k-1)/w) and must be out by slot ceil(k/w). Serving
the released block with the earliest deadline meets every deadline when the
weights add up to one, so after any number of slots each source has delivered
its share to within less than one block.

Weights are whole shares, hence the schedule repeats after as many slots as
there are shares. One such period is worked out. Sources with equal shares are
scheduled as one and take turns in its slots, which keeps each of them to within
one block as well; so thousands of small sources cost no more than a few. A
document's slot follows from its rank within its source. Nothing is dropped or
repeated: once a source has no more documents its slots stay empty and the others
go on in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapfeed.session import materialize

#: Fewest shares of the smallest source: the period grows with the inverse of the smallest weight.
LEAST_SHARE = 8
#: Most slots of a period. Only a source below LEAST_SHARE / MOST_SLOTS of the mix has its weight rounded more coarsely.
MOST_SLOTS = 100_000
#: Documents ranked together in one task; a larger source is ranked in several parts.
PART_ROWS = 2_000


def source_shares(
    docs: DataFrame, source_col: str, shares: Mapping[str, int] | None, temperature: float, total: int
) -> DataFrame:
    """(source, rows, share): whole shares from ``shares``, else from the sizes to the power ``temperature``."""
    counted = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    if shares is not None:
        if any(int(v) != v or v < 1 for v in shares.values()):
            raise ValueError("shares must be whole numbers of at least 1")
        given = F.create_map([F.lit(x) for pair in shares.items() for x in pair]) if shares else F.lit(None)
        return counted.withColumn("share", F.coalesce(given[F.col("source").cast("string")] if shares else given, F.lit(1)).cast("long"))
    sized = counted.withColumn("size", F.pow("rows", F.lit(temperature)))
    everything = Window.partitionBy()  # one row for each source
    every = F.sum("size").over(everything)
    unit = F.least(F.greatest(F.lit(total) / every, F.lit(LEAST_SHARE) / F.min("size").over(everything)), F.lit(MOST_SLOTS) / every)
    return sized.withColumn("share", F.greatest(F.lit(1), F.round(F.col("size") * unit)).cast("long")).drop("size")


def turns(shares: DataFrame) -> DataFrame:
    """Each source with its turn among the ``members`` that have the same ``share``."""
    alike = Window.partitionBy("share")
    return shares.withColumn("turn", F.row_number().over(alike.orderBy("source")) - 1).withColumn("members", F.count(F.lit(1)).over(alike))


def period(shares: DataFrame) -> DataFrame:
    """One period of the earliest-deadline-first schedule: (of_share, at, slot, period).

    Slot number ``at`` of all slots that the sources with ``of_share`` shares get.
    """
    joint = shares.groupBy("share").agg((F.count(F.lit(1)) * F.col("share")).alias("joint"))
    one = joint.agg(F.array_sort(F.collect_list(F.struct("share", "joint"))).alias("s")).withColumn(
        "period", F.expr("aggregate(s, 0L, (n, x) -> n + x.joint)")
    )
    served = one.where("period > 0").withColumn(
        "served",
        F.expr("""
            aggregate(
              sequence(0L, period - 1),
              named_struct('done', transform(s, x -> 0L), 'order', cast(array() as array<int>)),
              (acc, slot) -> transform(
                array(array_min(filter(
                  transform(s, (x, i) -> named_struct(
                    'deadline', if((acc.done[i] * period) div x.joint <= slot,
                                   ((acc.done[i] + 1) * period + x.joint - 1) div x.joint, null),
                    'i', i)),
                  job -> job.deadline is not null)).i),
                pick -> named_struct(
                  'done', transform(acc.done, (n, i) -> if(i = pick, n + 1L, n)),
                  'order', array_append(acc.order, pick)))[0],
              acc -> acc.order)"""),
    )
    slots = served.select("s", "period", F.posexplode("served").alias("slot", "i"))
    number = F.row_number().over(Window.partitionBy("i").orderBy("slot")) - 1
    return slots.select(F.expr("s[i].share").alias("of_share"), number.cast("long").alias("at"), F.col("slot").cast("long").alias("slot"), "period")


def scheduled(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Rows (block, share, turn, members) with the ``slot`` in which a source delivers that block."""
    joint = F.col("block") * F.col("members") + F.col("turn")
    dealt = rows.withColumn("joint", joint).withColumn("in_turn", F.expr("joint % (share * members)"))
    met = dealt.join(F.broadcast(slots), (F.col("share") == F.col("of_share")) & (F.col("in_turn") == F.col("at")))
    return met.withColumn("slot", F.expr("joint div (share * members) * period + slot")).drop("joint", "in_turn", "of_share", "at")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    shares: Mapping[str, int] | None = None,
    temperature: float = 0.5,
    total_shares: int = 1000,
    block_docs: int = 64,
    place_col: str = "place",
) -> DataFrame:
    """The documents with their place in the mix; sorting by it gives the mixed order.

    ``shares`` gives whole target weights by source (a source it doesn't name
    gets 1). Without it, weights follow the sources' sizes to the power
    ``temperature``: 1 keeps the proportions, 0 gives every source the same.

    All rows and columns stay; null is a source of its own. ``place_col`` is a
    struct (position, slot, block, release, deadline, share, period, complete):
    slot and block number, the slots between which the block is due, and whether
    every source still had documents in that slot. Positions are unique and
    ascending, with gaps where a source has run out. Within a source, documents
    follow the hash of their id.
    """
    plan = materialize(turns(source_shares(docs, source_col, shares, temperature, total_shares)))
    slots = materialize(period(plan))
    # The first slot that some source can no longer fill: from there on the mix is not complete.
    used = plan.withColumn("block", F.expr(f"cast(ceil(rows / {block_docs}) as long)"))
    end = scheduled(used, slots).agg(F.min("slot")).first()[0] or 0
    largest = docs.groupBy(source_col).count().agg(F.max("count")).first()[0] or 0
    parts = -(-largest // PART_ROWS) or 1

    part = F.pmod(F.xxhash64(F.col(id_col)), F.lit(parts))
    sizes = docs.groupBy(F.col(source_col).alias("source"), part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(plan, starts["source"].eqNullSafe(plan["source"])).select(
        starts["source"], F.col("part").alias("of_part"), "start", "share", "turn", "members"
    )

    # The document travels as one column, so that its own columns may have any name.
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), part.alias("part"))
    key, name = F.col("doc")[id_col], F.col("doc")[source_col]
    own = Window.partitionBy(name, "part").orderBy(F.xxhash64(key), key)
    ranked = whole.withColumn("rank", F.row_number().over(own) - 1)
    placed = ranked.join(starts, name.eqNullSafe(F.col("source")) & (F.col("part") == F.col("of_part")))
    placed = placed.withColumn("rank", F.col("rank") + F.col("start")).withColumn("block", F.expr(f"rank div {block_docs}"))
    placed = scheduled(placed, slots)
    place = F.expr(f"""
        named_struct(
          'position', slot * {block_docs} + rank % {block_docs}, 'slot', slot, 'block', block,
          'release', (block * period) div share, 'deadline', ((block + 1) * period + share - 1) div share,
          'share', share, 'period', period, 'complete', slot < {end})""")
    return placed.select(*[F.col("doc")[c].alias(c) for c in docs.columns], place.alias(place_col))
