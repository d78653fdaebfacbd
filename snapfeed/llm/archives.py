"""Web archives: write pages as WARC records, read them back, and index all captures by URL and time.

Spark's text writer makes the archives, as a record is text between line ends of
its own. A page whose payload an earlier page has is written as a revisit: its
headers and a reference, without the payload.

The index is merged as archives are: the captures of each archive are sorted
where they are read, and these sorted runs, cut at common bounds, are merged by a
tree of losers. No task sees more than the captures between two bounds.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapfeed.llm.ordering import number_rows
from snapfeed.session import bounded_broadcast, materialize

#: Mean size of an archive file; each is read whole.
ARCHIVE_BYTES = 16 << 20
#: Captures are merged in ranges of about SAMPLED * SAMPLES_EACH; one in SAMPLED is looked at to find their bounds.
SAMPLED, SAMPLES_EACH = 2_000, 25
#: The date of pages whose time of capture is not known.
UNDATED = "1970-01-01T00:00:00Z"
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text or binary column in base 32, as WARC headers write it."""
    digest = F.sha1(payload.cast("binary"))
    fifths = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*fifths)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_name(key: Column) -> Column:
    return F.concat(F.lit("<urn:capture"), F.coalesce(F.concat(F.lit(":"), F.url_encode(key.cast("string"))), F.lit("")), F.lit(">"))


def _header(name: str, value: Column | str) -> Column:
    """A header line; none where the value is null."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date_col: str | None = None
) -> None:
    """Write one WARC record for each page into new files under ``path``.

    Of pages with equal payloads the one with the smallest id is a response and
    the others revisit it; rows that repeat this id are responses too. A null
    page has an empty payload. White space in a URL is percent-encoded, a null
    URL has no header. ``date_col`` is the timestamp of the capture.
    """
    html, key = F.coalesce(F.col("html"), F.lit("")), F.col("id")
    when = F.date_format(F.to_utc_timestamp(F.col(date_col), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'") if date_col else F.lit(None)
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.coalesce(when, F.lit(UNDATED)).alias("date")
    ).withColumn("hash", F.sha2(html.cast("binary"), 256))
    shared = rows.groupBy("hash").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared, _ = bounded_broadcast(shared)
    rows = rows.join(shared, "hash", "left").withColumn("refers", F.when(~key.eqNullSafe(F.col("first")), F.col("first")))

    revisit, size = F.col("refers").isNotNull(), F.octet_length(html)
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"), _header("Content-Length", size), F.lit(END)
    )
    block = F.concat(http, F.when(revisit, "").otherwise(html))
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), r"\s", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_name(key)),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(html))),
        _header("WARC-Refers-To", F.when(revisit, _record_name(F.col("refers")))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("Content-Type", "application/http;msgtype=response"),
        _header("Content-Length", F.octet_length(block)),
        F.lit(END),
        block,
    )
    mean = pages.agg(F.avg(F.octet_length(F.col(html_col)))).first()[0] or 0
    each = max(1, int(ARCHIVE_BYTES / (mean + 500)))
    rows.select(record).write.option("lineSep", END * 2).option("maxRecordsPerFile", each).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split(END))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _name(uri: str) -> str | None:
    """The id that a record's name stands for."""
    name = uri.strip("<>").removeprefix("urn:capture")
    return unquote(name[1:].replace("+", " ")) if name else None


def records(archive: bytes) -> Iterator[dict]:
    """The response and revisit records of an archive, plain or gzipped, with their payloads.

    A revisit has no payload of its own: its size and digest are those that its
    headers give. A record that is cut short or does not match its digest raises.
    """
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = 0
    while at < len(archive):
        start, head = at, archive.find(b"\r\n\r\n", at)
        fields = _fields(archive[at:head]) if head > 0 and archive.startswith(b"WARC/", at) else {}
        if "content-length" not in fields:
            raise ValueError(f"no WARC record at byte {at}")
        at = head + 4 + int(fields["content-length"])
        if at > len(archive):
            raise ValueError(f"the record at byte {start} is cut short")
        http, _, payload = archive[head + 4 : at].partition(b"\r\n\r\n")
        at += 4
        kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind not in ("response", "revisit"):
            continue
        size = len(payload)
        if kind == "revisit":
            payload, size = None, int(_fields(http).get("content-length", 0))
        elif digest != (digest := base64.b32encode(hashlib.sha1(payload).digest()).decode()) and "warc-payload-digest" in fields:
            raise ValueError(f"the payload of the record at byte {start} does not match its digest")
        yield {
            "id": _name(fields.get("warc-record-id", "")), "url": fields.get("warc-target-uri"), "date": fields.get("warc-date", UNDATED),
            "record_type": kind, "refers_to": _name(fields.get("warc-refers-to", "")), "payload_bytes": size, "payload_digest": digest,
            "offset": start, "payload": payload,
        }


CAPTURE = "id string, url string, date string, record_type string, refers_to string, payload_bytes long, payload_digest string, offset long"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path`` with its archive, headers and payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame([{"archive": archive, **record} for record in records(content)])

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select("path", "content").mapInPandas(read, f"archive string, {CAPTURE}, payload binary")


def url_key(url: str | None) -> str:
    """The URL as indexes sort it: the host from its end, then path and query, without scheme, port 80 or 443 and fragment."""
    scheme, colon, rest = (url or "").partition("://")
    if not colon:
        return (url or "").replace(" ", "%20")
    rest = rest.partition("#")[0]
    cut = min((rest.find(c) for c in "/?" if c in rest), default=len(rest))
    host = rest[:cut].lower().removesuffix({"http": ":80", "https": ":443"}.get(scheme.lower(), ":"))
    return ",".join(reversed(host.split("."))) + ")" + (rest[cut:] or "/").replace(" ", "%20")


def index_line(archive: str, record: Mapping) -> bytes:
    """URL key, time and the other fields: such lines sort by URL, then time, then id."""
    time = "".join(c for c in record["date"] if c.isdigit())[:14]
    other = {k: v for k, v in record.items() if k != "payload"}
    return f"{url_key(record['url'])} {time} {json.dumps({**other, 'archive': archive}, ensure_ascii=False)}".encode()


def merge_runs(runs: Sequence[Sequence[bytes]]) -> Iterator[bytes]:
    """The lines of sorted runs in one order, by a tree that keeps the loser of each comparison.

    After a line has gone out, only its run's path to the root is compared again.
    """
    over = b"\xff"  # greater than any text in UTF-8
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    rest = [iter(run) for run in runs] + [iter(())] * (leaves - len(runs))
    heads = [next(run, over) for run in rest]
    winners, losers = [0] * leaves + list(range(leaves)), [0] * leaves
    for node in range(leaves - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1]
    while heads[best] != over:
        yield heads[best]
        heads[best] = next(rest[best], over)
        node = (leaves + best) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives under ``path``, numbered by URL key, then time, then id.

    Output: number (from 0), url_key, then each record's headers, its archive and
    its offset there.
    """

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame({"lines": [sorted(index_line(archive, r) for r in records(content))]})

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    runs = materialize(files.mapInPandas(sort, "lines array<binary>"))
    sample = runs.select(F.explode("lines").alias("line")).where(F.pmod(F.xxhash64("line"), F.lit(SAMPLED)) == 0)
    picked = number_rows(sample, F.col("line")).where(F.col("number") % SAMPLES_EACH == SAMPLES_EACH - 1)
    bounds = spark.sparkContext.broadcast(sorted(bytes(r["line"]) for r in picked.collect()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lines in map(list, batch["lines"]):
                pieces, at = [], 0
                while at < len(lines):
                    part = bisect_right(bounds.value, lines[at])
                    end = bisect_left(lines, bounds.value[part], at) if part < len(bounds.value) else len(lines)
                    pieces.append((part, lines[at:end]))
                    at = end
                yield pd.DataFrame(pieces, columns=["part", "lines"])

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for number, line in enumerate(merge_runs(list(pieces["lines"]))):
            name, _, fields = line.decode().split(" ", 2)
            rows.append({"part": key[0], "number": number, "url_key": name, **json.loads(fields)})
        return pd.DataFrame(rows)

    merged = runs.mapInPandas(cut, "part int, lines array<binary>").groupBy("part").applyInPandas(
        merge, f"part int, number long, url_key string, {CAPTURE}, archive string"
    )
    merged = materialize(merged)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sizes = merged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = merged.join(F.broadcast(starts), "part").withColumn("number", F.col("start") + F.col("number"))
    return placed.drop("part", "start")
