"""Web archives (WARC) compressed record by record with a shared dictionary.

Each archive starts with a skippable Zstandard frame that holds a dictionary, built from
records of that archive. Every record is a frame of its own, so one can be read alone, yet
compresses about as well as within a whole file. Of pages with equal payloads one is stored;
the others become short records that refer to it.

Spark writes the archives as its own output files: frames are the rows of a text table, and
the line separator is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrack.runtime import scratch_folder

DICTIONARY_FRAME, EMPTY_FRAME = 0x184D2A5D, "P*M\x18\0\0\0\0"
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
ARCHIVE_BYTES = 48 << 20
READ = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _compressor(records: list[bytes]) -> tuple[zstandard.ZstdCompressor, bytes]:
    """A compressor for an archive and its leading frame.

    Where the records are too few to train a dictionary, their own text serves as one.
    """
    sample, size = [], 0
    for record in records:
        sample.append(record[:DICTIONARY_BYTES])
        size += len(sample[-1])
        if size > SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample)
    except zstandard.ZstdError:
        text = b"".join(sample)[:DICTIONARY_BYTES]
        dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    frame = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes()
    return zstandard.ZstdCompressor(dict_data=dictionary), frame


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shortest_revisit: int = 0
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``*.warc.zst`` files in ``folder``.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least
    ``shortest_revisit`` bytes, the page with the largest id is a response record and the
    others revisit it. ``date`` is when the pages were fetched. Pages without an id are
    responses if no page with one has their payload.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    size = pages.agg(F.sum(F.length("payload"))).first()[0] or 0
    archives = 1 + size // ARCHIVE_BYTES

    keys = pages.where(F.length("payload") >= shortest_revisit).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = (
        keys.join(first, "digest").where("page_id < refers_to or (page_id is null and refers_to is not null)")
        .select(F.coalesce("page_id", F.lit(-1)).alias("key"), F.col("page_id").isNull().alias("unnamed"), "digest", "refers_to")
        .distinct()
    )
    keyed = pages.withColumns({"key": F.coalesce("page_id", F.lit(-1)), "unnamed": F.col("page_id").isNull()})
    on = ["key", "unnamed", "digest"]
    rows = keyed.repartition(archives, *on).join(revisits, on, "left").select("page_id", "url", "payload", "refers_to")

    def compress(batches):
        compressor = None
        for batch in batches:
            records = (
                _record(r["page_id"], r["url"], r["payload"], r["refers_to"], r["refers_to"] is not None, date)
                for part in range(0, len(batch), 500) for r in batch.slice(part, 500).to_pylist()
            )
            frames: list[bytes] = []
            if compressor is None and len(batch):
                records = list(records)
                compressor, dictionary = _compressor(records)
                frames.append(dictionary)
            for record in records:
                frames.append(compressor.compress(record))
                if len(frames) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                    frames = []
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    frames = rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME).text(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in files.globStatus(path(f"{folder}/part-*.txt")) or []:
        name = file.getPath().getName()
        files.rename(file.getPath(), path(folder, name.removesuffix(".txt") + ".warc.zst"))


def _fields(lines: io.BufferedReader) -> dict[str, str]:
    found = {}
    for line in iter(lines.readline, b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _records(archive: bytes):
    """The fields and the block of each record of an archive."""
    dictionary = None
    magic, size = struct.unpack("<II", archive[:8].ljust(8, b"\0"))
    if magic == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)
    while lines.readline().startswith(b"WARC/"):
        fields = _fields(lines)
        yield fields, lines.read(int(fields["content-length"]))
        lines.read(4)


def _page(name: str | None) -> int | None:
    number = name and name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``.

    Revisits have the size and digest of the payload that they stand for, and a null payload.
    """

    def read(batches):
        names = [x.split()[0] for x in READ.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for fields, block in _records(archive.as_py()):
                    block = io.BytesIO(block)
                    block.readline()
                    http, payload = _fields(block), block.read()
                    revisit = fields["warc-type"] == "revisit"
                    rows.append((
                        _page(fields["warc-record-id"]),
                        int(http["content-length"]) if revisit else len(payload),
                        fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                        fields["warc-type"], _page(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
                        None if revisit else payload,
                    ))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(read, READ)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the ``pages``, read the archives back, and list their records."""
    folder = f"{scratch_folder(spark, 'archives')}/pages"
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archives(spark, folder).drop("url", "payload")
