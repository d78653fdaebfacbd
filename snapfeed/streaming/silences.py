"""Watch deliveries as a stream and name the feeds that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELIVERY = "feed_name string, delivered_at timestamp"


def watch_deliveries(spark: SparkSession, arriving: str, log: str, checkpoint: str) -> None:
    """Note the deliveries listed in Parquet files under ``arriving`` since the last run.

    Each micro-batch writes the moments of its deliveries to a folder of its own
    under ``log``. One that is repeated after a stop replaces its folder, so no
    delivery is lost or counted twice.
    """

    def note(batch: DataFrame, number: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{log}/batch={number}")

    stream = spark.readStream.schema(DELIVERY).parquet(arriving).where("delivered_at is not null")
    query = stream.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def silences(deliveries: DataFrame, hours: int = 72) -> DataFrame:
    """(feed_name, silent_from, silent_until): the times over ``hours`` in which a feed delivered nothing.

    ``silent_until`` is the delivery that ended the silence. It is null for a feed
    that has been silent since, measured by the newest delivery of any feed. The
    result follows from all deliveries noted so far, in whatever order they came:
    a late one shortens, splits or removes a silence.
    """
    moments = deliveries.select("feed_name", "delivered_at").distinct()
    newest = moments.agg(F.max("delivered_at")).first()[0]
    following = F.lead("delivered_at").over(Window.partitionBy("feed_name").orderBy("delivered_at"))
    gaps = moments.withColumn("silent_until", following)
    end = F.coalesce("silent_until", F.lit(newest).cast("timestamp"))
    silent = F.unix_micros(end) - F.unix_micros("delivered_at") > hours * 3_600_000_000
    return gaps.where(silent).select("feed_name", F.col("delivered_at").alias("silent_from"), "silent_until")


def noted_silences(spark: SparkSession, log: str, hours: int = 72) -> DataFrame:
    """The silences among all deliveries that :func:`watch_deliveries` has noted."""
    return silences(spark.read.schema(DELIVERY).parquet(log), hours)
