"""From raw documents to sampled training encodings, one stage after another.

Each stage takes all documents that the one before kept. Between stages they
are written as Parquet to the shared folder, so a lost executor costs at most
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm import language, line_dedup, mixing, segmentation, simhash
from snapfeed.session import new_work_path


def _whole(docs: DataFrame, *read: str) -> DataFrame:
    """Each document as one column ``doc``, so that its own columns may have any name, beside those that a stage reads."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *[docs[c] for c in read])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised, which ``lang`` then names; rejected ones go."""
    found = language.identify(_whole(docs, "text"), language.train(docs)).where("not language.rejected")
    return found.select(*[F.col("language.lang").alias("lang") if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, once.

    Different texts with the same id are documents of their own. Documents
    without an id can't be told apart by it and stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    keyed = _whole(docs, "doc_id", "text").select("doc", "text", key.alias("key"))
    groups = simhash.near_duplicates(keyed, id_col="key", shingle_words=4, max_bits=4)
    later = groups.where("key <> component_id").select("key").distinct()
    named = keyed.where("key is not null").join(later, "key", "left_anti").dropDuplicates(["key"])
    return named.select("doc.*").unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order of the mix: files and rows read in order keep the target weights."""
    placed = mixing.mix_sources(_whole(docs, "doc_id", "source")).select("doc", F.col("place.position").alias("position"))
    return placed.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")


def sample_encodings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled encodings of every document."""
    return segmentation.sample_segmentations(docs, segmentation.load_model(), k=2)


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encodings", sample_encodings),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
