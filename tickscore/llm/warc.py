"""Web archives (WARC 1.1) that store equal payloads once.

Of pages with the same payload, the one with the smallest id becomes a
``response`` record; the others become ``revisit`` records that refer to it.
Only payload digests and ids are grouped, and a digest shared by very many pages
is spread over several join keys.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_BYTES = 100  # smaller payloads are always stored: a revisit record would save nothing
RECORDS_PER_FILE = 2000
SPREAD = 16

_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def join_spread(many: DataFrame, few: DataFrame, key: str, by: Column, how: str = "left") -> DataFrame:
    """Join where one key may hold a large part of ``many``: its rows are dealt over ``SPREAD`` copies of ``few``'s row."""
    dealt = many.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(SPREAD)))
    copies = few.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def resolve_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` of every page; ``refers_to`` is NULL for a response.

    A NULL payload counts as empty.  Rows that repeat the smallest id of a
    payload are all responses.
    """
    payload = F.coalesce(html, F.lit(""))
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    originals = (
        rows.where(F.octet_length("payload") >= LEAST_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    joined = join_spread(rows, originals, "digest", F.col("page_id"))
    return joined.select("page_id", "url", "payload", "digest",
                         F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def records(resolved: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Each page as the text of a WARC record with a fresh header, in the column ``value``.

    The two line ends that close a record are left to the writer.  Control
    characters in a URL are dropped, and headers without a value are left out.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    headers = {
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": _urn(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x1F\x7F]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Refers-To": _urn(F.col("refers_to")),
        "WARC-Profile": F.when(revisit, F.lit(_SAME_PAYLOAD)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return resolved.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_END), block).alias("value"))


def write_archives(written: DataFrame, folder: str) -> None:
    """Write records as compressed archives; every record ends with two line ends."""
    written.write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a compressed archive."""
    with gzip.open(io.BytesIO(content)) as archive:
        while archive.readline():
            header = {}
            while line := archive.readline().strip():
                name, _, value = line.decode().partition(": ")
                header[name] = value
            yield header, archive.read(int(header["Content-Length"]))
            archive.read(len(_END))


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, record_type, digest, refers_to, payload`` of every record in a folder of archives.

    The payload of a revisit record is empty: it is the one of the response it refers to.
    """
    names = ["page_id", "url", "record_type", "digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [
                    (_page(h.get("WARC-Record-ID")), h.get("WARC-Target-URI"), h["WARC-Type"],
                     h["WARC-Payload-Digest"].removeprefix("sha256:"), _page(h.get("WARC-Refers-To")),
                     block.partition(_END.encode())[2])
                    for h, block in parse_archive(content.as_py())
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").schema(
        "path string, modificationTime timestamp, length long, content binary").load(folder)
    return files.select("content").mapInArrow(
        parse, "page_id long, url string, record_type string, digest string, refers_to long, payload binary")
