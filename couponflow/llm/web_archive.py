"""Write web pages as WARC files, read them back, and index the captures on two levels.

The index sorts captures by URL, host reversed, into compressed blocks of lines.  A sparse directory holds
each block's first key.  A lookup searches the directory by bisection, opens the blocks that can hold the URL,
and reads only the record's byte range from its archive file.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.plans.workspace import brief_shuffles

#: Payloads below this size are stored each time, since a reference saves nothing.
LEAST_SHARED = 100
#: Records in an archive file; bounds what a reader holds.
RECORDS_PER_FILE = 1_000
#: Captures in a block of the index, and blocks in the directory at most: blocks grow with huge archives.
LINES, BLOCKS = 3_000, 1_000_000
#: The date written into records; pages carry none.
DATE = "1970-01-01T00:00:00Z"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

_CAPTURES = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "file string, start long, length long"
)
_BLOCKS = "first_key string, last_key string, captures long, lines binary"


def _records(pages: DataFrame) -> DataFrame:
    """Each page's WARC record as text, without its last line feed."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\r\n]", "").alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("bytes"),
        F.sha2(html, 256).alias("digest"),
    )
    first = (
        rows.where(F.col("bytes") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1 and first is not null")
        .select("digest", "first")
    )
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.format_string("<urn:page:%s>", F.col("page_id"))),
        field("WARC-Date", F.lit(DATE)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%s>", F.col("first")))),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Payload-Length", F.col("bytes")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length(payload) + len(HTTP)),
    )
    return rows.join(first, "digest", "left").select(F.concat(head, F.lit("\r\n" + HTTP), payload, F.lit("\r\n\r")).alias("value"))


def write_archive(pages: DataFrame, folder: str) -> None:
    """One record for each row of ``pages`` (``page_id``, ``url``, ``html``) in WARC files in ``folder``.

    A null html is an empty payload and a null url leaves the field out.  Of equal payloads of ``LEAST_SHARED``
    bytes or more, the one with the smallest ``page_id`` is stored and the others refer to it.  Spark's text
    writer ends each record with the line feed it still lacks, so whole and only whole files appear.
    """
    with brief_shuffles(pages.sparkSession):
        _records(pages).write.option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Each record of a WARC file: its fields, payload, first byte and length."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at : body - 4].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = body + int(fields["Content-Length"])
        payload = content[content.index(b"\r\n\r\n", body) + 4 : end]
        yield fields, payload, at, end + 4 - at
        at = end + 4


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the archive files in ``folder``; payload sizes and digests of stored payloads
    are taken from the bytes read, and a digest that differs from its field is an error."""

    def captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for fields, payload, start, length in parse_records(content):
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    size = int(fields["Payload-Length"])
                    if kind == "response" and (len(payload), sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged record at byte {start} of {path}")
                    page, first = _page(fields.get("WARC-Record-ID")), _page(fields.get("WARC-Refers-To"))
                    rows.append((page, fields.get("WARC-Target-URI"), kind, first, size, digest, path, start, length))
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _CAPTURES.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInPandas(captures, _CAPTURES)


def url_key(url: Column) -> Column:
    """A URL's sort key: host parts from the last to the first, then the path; ``''`` for null."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_replace(rest, r"^[^/?#]*", "")
    return F.when(rest == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path))


def write_index(captures: DataFrame, folder: str) -> None:
    """Blocks of captures sorted by URL key, and the directory of their first keys."""
    spark = captures.sparkSession
    keyed = captures.withColumn("key", url_key(F.col("url")))
    lines = max(LINES, -(-captures.count() // BLOCKS))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left: list[dict] = []

        def block(rows: list[dict]) -> pd.DataFrame:
            packed = zlib.compress("\n".join(map(json.dumps, rows)).encode())
            return pd.DataFrame([(rows[0]["key"], rows[-1]["key"], len(rows), packed)], columns=["first_key", "last_key", "captures", "lines"])

        for batch in batches:
            left += batch.astype(object).where(batch.notna(), None).to_dict("records")
            while len(left) >= lines:
                yield block(left[:lines])
                left = left[lines:]
        if left:
            yield block(left)

    ordered = keyed.repartitionByRange("key", "page_id", "start").sortWithinPartitions("key", "page_id", "start")
    with brief_shuffles(spark):
        ordered.mapInPandas(blocks, _BLOCKS).write.parquet(os.path.join(folder, "blocks"))
    spark.read.parquet(os.path.join(folder, "blocks")).select("first_key", "last_key").write.parquet(os.path.join(folder, "directory"))


def _opened(blocks: DataFrame) -> DataFrame:
    """The captures in some blocks of the index."""

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["lines"]:
                frame = pd.DataFrame(map(json.loads, zlib.decompress(packed).decode().split("\n")))
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return blocks.select("lines").mapInPandas(opened, _CAPTURES + ", key string")


def all_captures(spark: SparkSession, index: str) -> DataFrame:
    """Every capture that the index in folder ``index`` lists."""
    return _opened(spark.read.schema(_BLOCKS).parquet(os.path.join(index, "blocks")))


def look_up(spark: SparkSession, index: str, urls: list[str]) -> DataFrame:
    """The captures of some URLs; only index blocks whose keys reach over one of them are opened."""
    directory = sorted(tuple(r) for r in spark.read.parquet(os.path.join(index, "directory")).collect())
    firsts, lasts = [f for f, _ in directory], [last for _, last in directory]
    keys = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url"))).collect()]
    wanted = {firsts[i] for key in keys for i in range(bisect_left(lasts, key), bisect_right(firsts, key))}
    blocks = spark.read.schema(_BLOCKS).parquet(os.path.join(index, "blocks")).where(F.col("first_key").isin(*wanted))
    return _opened(blocks).where(F.col("url").isin(*urls))


def read_payload(spark: SparkSession, file: str, start: int, length: int) -> bytes:
    """The payload of one record, from its byte range in an archive file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(start)
        content = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()
    return next(parse_records(content))[1]
