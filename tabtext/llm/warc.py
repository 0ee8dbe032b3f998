"""Writing web pages as WARC records, and reading them back with their segments reassembled.

Large records are cut into segments: continuation records name the record they continue and their
number. The reader groups them by that origin, orders them, verifies the total length and decodes
the chunked transfer framing of the HTTP response inside.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabtext.llm.ngram_join import small_or_whole
from tabtext.llm.rows import read, stored
from tabtext.sources.tables import work_folder

#: Payloads of at least so many bytes are stored once.
REVISITED_BYTES = 1000
SEGMENT_BYTES = 65_536
CHUNK_BYTES = 16_384
#: Segments in a file: it stays below 300 MB, as a reader takes each file whole.
FILE_RECORDS = 4096
END = "\r\n"

RECORD = pa.schema([
    ("record_id", pa.string()), ("kind", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
    ("segment", pa.int64()), ("total", pa.int64()), ("block", pa.binary())])
RECORD_TYPES = ("record_id string, kind string, refers_to string, digest string, segment long, total long, "
                "block binary")


def record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def page_of(record: Column) -> Column:
    """The page id in a record's name; empty ids are null."""
    return F.nullif(F.regexp_extract(record, r"^<urn:page:(.*):[0-9a-f]{40}>$", 1), F.lit(""))


def chunked(payload: Column) -> Column:
    """A payload in the framing of HTTP's chunked transfer coding."""
    starts = F.sequence(F.lit(0), F.greatest(F.length(payload) - 1, F.lit(0)), F.lit(CHUNK_BYTES))
    chunks = F.transform(starts, lambda i: F.substring(payload, i + 1, F.lit(CHUNK_BYTES)))
    framed = F.transform(F.filter(chunks, lambda c: F.length(c) > 0), lambda c: F.concat(
        F.encode(F.concat(F.hex(F.length(c)), F.lit(END)), "UTF-8"), c, F.encode(F.lit(END), "UTF-8")))
    return F.concat(F.aggregate(framed, F.lit(b""), lambda all_, c: F.concat(all_, c)), F.lit(b"0\r\n\r\n"))


def write_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html") -> None:
    """Write one record for each page to WARC files in a new folder.

    Of equal payloads of at least 1000 bytes, the page with the largest id holds the payload; the
    others' records are revisits that refer to it. Null html is an empty payload.
    """
    html = F.encode(F.coalesce(html_column, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Repeated payloads are found by their digests alone. Payloads only move if very many are repeated.
    stored_once = stored(rows.where(F.length("payload") >= REVISITED_BYTES).groupBy("digest").agg(
        F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(small_or_whole(stored_once), "digest", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))

    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    full = F.concat(F.lit((head + "Transfer-Encoding: chunked\r\n\r\n").encode()), chunked(F.col("payload")))
    bare = F.encode(F.concat(F.lit(head + "Content-Length: "), F.length("payload"), F.lit("\r\n\r\n")), "UTF-8")
    rows = rows.select("id", "url", "digest", "holder", revisit.alias("revisit"),
                       F.when(revisit, bare).otherwise(full).alias("block"))
    starts = F.sequence(F.lit(0), F.length("block") - 1, F.lit(SEGMENT_BYTES))
    parts = rows.select("*", F.size(starts).alias("n_parts"), F.posexplode(starts).alias("part", "start"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END))

    own = record_id(F.col("id"), F.col("digest"))
    first = F.col("part") == 0
    body = F.substring("block", F.col("start") + 1, F.lit(SEGMENT_BYTES))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.when(first, own).otherwise(F.concat(F.rtrim(own, F.lit(">")), F.lit("#"), "part", F.lit(">")))),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), line("WARC-Refers-To", record_id(F.col("holder"), F.col("digest")))).otherwise(""),
        F.when(F.col("n_parts") > 1, line("WARC-Segment-Number", F.col("part") + 1)).otherwise(""),
        F.when(~first, line("WARC-Segment-Origin-ID", own)).otherwise(""),
        F.when((F.col("n_parts") > 1) & (F.col("part") == F.col("n_parts") - 1),
               line("WARC-Segment-Total-Length", F.length("block"))).otherwise(""),
        line("Content-Length", F.length(body)), F.lit(END))
    # The text writer ends each value with the two line breaks that end a record.
    parts.select(F.concat(F.encode(header, "UTF-8"), body).cast("string").alias("value")).write.option(
        "lineSep", END * 2).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def records(content: bytes) -> Iterator[tuple]:
    """The records of a WARC file, as rows of RECORD; a file cut short raises an error."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split(END)
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        length = int(fields["content-length"])
        block = content[end + 4:end + 4 + length]
        if not lines[0].startswith("WARC/") or len(block) < length:
            raise ValueError(f"broken WARC record at byte {at}")
        total = fields.get("warc-segment-total-length")
        yield (fields.get("warc-segment-origin-id", fields["warc-record-id"]), fields["warc-type"],
               fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:"),
               int(fields.get("warc-segment-number", 0)), total and int(total), block)
        at = end + 4 + length + 4


def payload(block: bytes) -> tuple[int, bytes]:
    """The payload's length and the payload of an HTTP response; a revisit only tells the length."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding") != b"chunked":
        return int(fields.get(b"content-length", len(body))), body
    chunks, at = [], 0
    while size := int(body[at:(end := body.index(b"\r\n", at))].split(b";")[0], 16):
        chunks.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    whole = b"".join(chunks)
    return len(whole), whole


def batches_of(rows: Iterator[tuple], schema: pa.Schema, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows, whose last value is binary, in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1])
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, kind, refers_to, digest, payload_bytes, payload) of the responses and revisits in a
    folder of WARC files.

    Records that are an exact copy of another keep their number. A record whose segments are missing
    or don't add up to the stated length raises an error. Only segmented records are shuffled.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    found = files.mapInArrow(lambda batches: batches_of(
        (r for batch in batches for content in batch["content"] for r in records(content.as_py())), RECORD), RECORD_TYPES)
    whole = found.where("segment = 0").select("record_id", "kind", "refers_to", "digest", "block")
    parts = found.where("segment > 0").groupBy("record_id", "segment").agg(
        F.count("*").alias("copies"), F.min_by("kind", "segment").alias("kind"), F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"), F.max("total").alias("total"), F.first("block").alias("block"))
    ordered = F.array_sort(F.collect_list(F.struct("segment", "block", "kind")))
    joined = parts.groupBy("record_id").agg(
        ordered.alias("parts"), F.max("total").alias("total"), F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"), F.max("copies").alias("copies"))
    block = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["block"]))
    joined = joined.withColumn("block", block).withColumn("block", F.when(
        F.length("block") == F.col("total"), F.col("block")).otherwise(
            F.raise_error(F.concat(F.lit("segments missing in "), "record_id"))))
    again = joined.select("record_id", F.get("parts", F.lit(0))["kind"].alias("kind"), "refers_to", "digest", "block",
                          F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("col")

    @F.pandas_udf("payload_bytes long, payload binary")
    def decode(blocks):
        import pandas as pd

        return pd.DataFrame([payload(b) for b in blocks], columns=["payload_bytes", "payload"])

    every = whole.unionByName(again)
    return every.select("record_id", "kind", "refers_to", "digest", decode("block").alias("decoded")).select(
        "record_id", "kind", "refers_to", "digest", "decoded.*")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read the archive back, and report each page's record."""
    pages = read(spark, folder, "pages")
    path = f"{work_folder(spark)}/warc-{uuid.uuid4().hex}"
    write_pages(pages, path)
    kind = pages.schema["page_id"].dataType
    digest = F.when(F.col("kind") == "revisit", F.col("digest")).otherwise(F.sha1("payload"))
    return read_pages(spark, path).select(
        page_of(F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        F.col("kind").alias("record_type"), page_of(F.col("refers_to")).cast(kind).alias("refers_to"))
