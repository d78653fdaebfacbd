"""Ready jobs over a folder of corpus tables: documents, embeddings, pages and labels."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapfeed.llm import (
    archives, cover_tree, digests, divergence, importance, language, line_dedup, main_text, mixing, personal_data,
    segmentation, simhash, url_rules,
)
from snapfeed.llm.ordering import number_rows
from snapfeed.session import new_work_path

#: Host rules that stand above whatever is learned from labels.
HOST_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of links at cosine 0.95 and its group."""
    return cover_tree.near_embeddings(_table(spark, data_dir, "embeddings"), cosine=0.95)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the hash of what stays without repeated lines."""
    docs = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), counts_col="counts")
    return docs.select(
        "doc_id", F.col("counts.lines").alias("n_lines"), F.col("counts.dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the host rules, else by rules mined from labels.

    A page's URL carries the number of the document it shows, so the document's
    labels are the URL's: toxic or low-quality ones should be blocked.
    """
    pages, labels = _table(spark, data_dir, "pages"), _table(spark, data_dir, "labels")
    shown = F.regexp_extract(url_rules.path_of(F.col("url")), "/([0-9]+)", 1).try_cast("long")
    blocked = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id").select("url", blocked.alias("blocked"))
    rules = url_rules.mine_rules(labelled, min_pages=5, min_confidence=0.6)
    return url_rules.judge_urls(pages, HOST_RULES, rules)


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind and all spans."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    base = personal_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts,
        F.sha2(_joined_spans(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        _joined_spans(F.col("spans")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix whose weights are the square roots of the sources' sizes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, temperature=0.5, block_docs=64).select("doc_id", "source", "place.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    found = language.identify(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


#: Documents whose successors are found together, and rows that a Python worker handles at once.
NEIGHBOURS, ROWS = 10_000, 500


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows in small slices: only these become Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS).to_pylist()


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest, its likeness to the next document and to an edited copy of itself.

    In the copy, the last quarter of the characters gives way to the start of the
    next document by id; the first one follows the last. Rows that share an id
    follow each other. A row without an id has no next document: its copy just
    ends early, and ``near_next`` is null.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("binary").alias("text"))
    ranks = digests.rarity(digests.entropy_counts(docs))
    # Every NEIGHBOURS-th id starts a range. A range's first rows also go to the range before, as the successors of its last.
    ids = number_rows(docs.where("doc_id is not null").select("doc_id").distinct(), F.col("doc_id"))
    starts = np.array(sorted(r[0] for r in ids.where(F.col("number") % NEIGHBOURS == 0).select("doc_id").collect()), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for rows in _slices(batches):
            texts = [r["text"] or b"" for r in rows]
            dealt = []
            for row, text, digest in zip(rows, texts, digests.digests(texts, ranks)):
                key, packed = row["doc_id"], packer.compress(text)
                # Rows without an id need no neighbours and go anywhere.
                at = -1 - zlib.crc32(text) % NEIGHBOURS if key is None else int(np.searchsorted(starts, key, "right")) - 1
                dealt.append({"at": at, "guest": False, "doc_id": key, "packed": packed, "digest": digest})
                if key is not None and key == starts[at]:
                    dealt.append({**dealt[-1], "at": (at - 1) % len(starts), "guest": True})
            yield pa.RecordBatch.from_pylist(dealt, dealt_schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor()
        text_of = lambda packed: opener.decompress(packed).decode(errors="replace")
        for rows in _slices(batches):
            texts = [text_of(r["packed"]) for r in rows]
            following = [None if r["doc_id"] is None else r["following"] for r in rows]
            edited = [
                (text[: len(text) - len(text) // 4] + (text_of(f["packed"])[: len(text) // 4] if f else "")).encode()
                for text, f in zip(texts, following)
            ]
            yield pa.RecordBatch.from_pylist([
                {
                    "doc_id": row["doc_id"], "n_chars": len(text), "edited_sha256": hashlib.sha256(copy).hexdigest(),
                    "fingerprint": digests.digest_text(row["digest"]), "edited_fingerprint": digests.digest_text(digest),
                    "near_edited": digests.likeness(row["digest"], digest),
                    "near_next": digests.likeness(row["digest"], f["digest"]) if f else None,
                }
                for row, text, f, copy, digest in zip(rows, texts, following, edited, digests.digests(edited, ranks))
            ], compared_schema)

    dealt_schema = pa.schema([("at", pa.int64()), ("guest", pa.bool_()), ("doc_id", pa.int64()), ("packed", pa.binary()), ("digest", pa.binary())])
    texts, likenesses = ["edited_sha256", "fingerprint", "edited_fingerprint"], ["near_edited", "near_next"]
    compared_schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(c, pa.string()) for c in texts], *[(c, pa.float64()) for c in likenesses]]
    )
    dealt = docs.mapInArrow(deal, "at long, guest boolean, doc_id long, packed binary, digest binary")
    order = Window.partitionBy("at").orderBy("guest", "doc_id", F.xxhash64("packed"))
    paired = dealt.withColumn("following", F.lead(F.struct("packed", "digest")).over(order)).where("not guest")
    return paired.select("doc_id", "packed", "digest", "following").mapInArrow(
        compare, "doc_id long, n_chars long, " + ", ".join([*[f"{c} string" for c in texts], *[f"{c} double" for c in likenesses]])
    )


def sampled_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different sampled encodings of every document, with the model that TOKENIZER_DIR holds.

    Each is decoded again; ``decoded_sha256`` is the hash of the text that its pieces spell.
    """
    model = segmentation.load_model()
    sampled = segmentation.sample_segmentations(_table(spark, data_dir, "documents"), model, k=2)
    decoded = segmentation.decode_pieces(sampled, model, out_col="decoded")
    return decoded.withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("decoded")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = main_text.extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank of the quarter drawn."""
    drawn = importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=25, min_words=20, seed=7)
    return drawn.withColumnRenamed("features", "n_features")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distances between the sources of each language, and each source's most typical terms."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"), min_docs=10, top_terms=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its capture in freshly written web archives, with its place in the captures' order."""
    path = new_work_path(spark, "archives")
    pages = _table(spark, data_dir, "pages")
    archives.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return archives.capture_history(spark, path).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "number",
    )
