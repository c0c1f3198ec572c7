"""Conversion of legacy web archives (ARC, versions 1 and 2) to WARC, with repeated payloads stored once.

An ARC record is a header line and as many bytes as it declares.  Which fields the line has depends on the version and is
declared at the beginning of each archive.  The converter reads records by their declared lengths and gives each an equivalent
WARC header: an identifier that a second run makes again, an ISO time stamp, a type and a digest of its payload.  Of records
with equal payloads one is written whole (``response``); the others point to it and keep only their HTTP header (``revisit``).

Archives are read and written by Spark's own file sources, so they may lie wherever Spark can read and write.  One archive is
handled by one task and must stay below 2 GB, compressed; many archives are handled at the same time.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import written
from fleetlens.session import broadcast_if_small

# Shorter payloads are always written whole.
SMALLEST_REVISIT = 100
# Bytes of records handed to Spark at a time.
BATCH_BYTES = 8 << 20

ARC_FIELDS = "archive string, position long, url string, ip string, date string, mime string, head binary, payload binary, problem string"
# WARC header fields that are read back, with their column names.  Those that begin with X are extensions, which other readers skip.
WARC_NAMES = {
    "WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Target-URI": "url", "WARC-Date": "date", "WARC-Payload-Digest": "payload_digest",
    "WARC-Refers-To": "refers_to", "X-Payload-Length": "payload_length", "X-Source-ID": "source_id", "X-Refers-To-Source-ID": "refers_to_source_id",
}
WARC_FIELDS = ", ".join(["archive string", *[f"{c} string" for c in WARC_NAMES.values()], "head binary", "payload binary", "problem string"])


class DamagedArchive(ValueError):
    """The rest of an archive cannot be read, as a header or a declared length is wrong."""


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _block(stream: io.BufferedIOBase, length: str) -> bytes:
    if not re.fullmatch("[0-9]+", length):
        raise DamagedArchive(f"length {length!r}")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise DamagedArchive(f"{len(block)} of {length} bytes")
    return block


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the empty line behind it, and payload.  Old servers end lines without a carriage return."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: end.end()], block[end.end() :]) if end else (b"", block)


def arc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one ARC archive, the description at its beginning included."""
    names, described = [], ""
    while True:
        position, line = stream.tell(), stream.readline()
        if not line:
            return
        if not line.strip():  # records are separated by empty lines
            continue
        header = line.decode("utf-8", "replace").strip("\r\n")
        length = header.rpartition(" ")[2]
        if header.startswith("filedesc://"):  # the fields of the following header lines are declared here
            block = _block(stream, length)
            names = [n.lower() for n in block.decode("utf-8", "replace").split("\n")[1:2] for n in n.split()]
            url, ip, date, mime = (header.split(" ") + [""] * 3)[:4]
            described = date
        else:
            values = header.rsplit(" ", len(names) - 1) if names else []  # an address may hold spaces
            if not names or len(values) != len(names):
                raise DamagedArchive(f"header line {header[:200]!r}")
            fields = dict(zip(names, values))
            block = _block(stream, length)
            url, ip, date, mime = (fields.get(n, "-") for n in ("url", "ip-address", "archive-date", "content-type"))
        head, payload = _http_parts(block)
        date = date + "00" if re.fullmatch("[0-9]{12}", date) else date
        yield {
            "position": position, "url": url, "ip": ip, "mime": mime, "head": head, "payload": payload,
            "date": date if re.fullmatch("[0-9]{14}", date) else described,
        }


def warc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one WARC archive."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchive(f"record begins with {line[:200]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        head, payload = _http_parts(_block(stream, fields.get("content-length", "")))
        yield {column: fields.get(name.lower()) for name, column in WARC_NAMES.items()} | {"head": head, "payload": payload}


def _read(files: DataFrame, records: Callable[[io.BufferedIOBase], Iterator[dict]], fields: str) -> DataFrame:
    """Records of the archives in ``files`` (path, content)."""
    names = [f.split()[0] for f in fields.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, types[f.split()[1]]) for n, f in zip(names, fields.split(", "))])

    def parsed(path: str, content: bytes) -> Iterator[dict]:
        archive = path.rpartition("/")[2]
        try:
            for record in records(_opened(content)):
                yield {"archive": archive, **record}
        except (DamagedArchive, EOFError, OSError) as error:
            yield {"archive": archive, "problem": str(error)}

    def batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in files:
            for path, content in zip(some["path"], some["content"]):
                rows, size = [], 0
                for record in parsed(path.as_py(), content.as_py()):
                    rows.append(record)
                    size += len(record.get("payload", b"")) + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").mapInArrow(batches, fields)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archives in a folder, compressed or not, each as a row of path and content."""
    return spark.read.format("binaryFile").load(folder)


def read_arc(files: DataFrame) -> DataFrame:
    """One row per record of ARC archives: archive, position, url, ip, date (14 digits), mime, head (the HTTP header) and payload.

    A damaged archive gives the records before the damage and then a row whose ``problem`` says what is wrong.
    """
    return _read(files, arc_records, ARC_FIELDS)


def read_warc(files: DataFrame) -> DataFrame:
    """One row per record of WARC archives: the header fields of ``WARC_NAMES``, head (the HTTP header), payload and problem."""
    return _read(files, warc_records, WARC_FIELDS)


def described(records: DataFrame, source_header: str | None = None) -> DataFrame:
    """ARC records with their WARC identifier, type, time stamp, payload_digest (SHA-256), payload_length and source_id.

    ``source_header`` names an HTTP header in which the crawler left its own number of the page.
    """
    digest = F.sha2("payload", 256)
    name = F.md5(F.concat_ws(" ", "archive", "position", "url", "date", "payload_digest"))
    part = lambda start, length: F.substring(name, start, length)
    uuid = F.concat(part(1, 8), F.lit("-"), part(9, 4), F.lit("-3"), part(14, 3), F.lit("-a"), part(18, 3), F.lit("-"), part(21, 12))
    source = F.lit(None).cast("string")
    if source_header:
        source = F.nullif(F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(source_header)}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    kind = F.when(F.col("url").startswith("filedesc://"), "warcinfo").when(F.octet_length("head") > 0, "response").otherwise("resource")
    return records.where("problem IS NULL").select(
        "*", digest.alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_length"), kind.alias("type"), source.alias("source_id")
    ).withColumn("record_id", F.concat(F.lit("urn:uuid:"), uuid)).withColumn(
        "date", F.regexp_replace("date", "(.{4})(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z")
    )


def revisits(records: DataFrame, order: Column) -> DataFrame:
    """(record_id, first) of responses whose payload another response has too; ``first`` is the one of them that is least by ``order``.

    ``records`` comes from ``described``.  No payload is shuffled, only digests and identifiers.
    """
    place = F.struct(order.isNull().alias("last"), order.alias("order"), "archive", "position", "record_id", "url", "date", "source_id")
    known = records.where((F.col("type") == "response") & (F.col("payload_length") >= SMALLEST_REVISIT))
    known = written(known.select("record_id", "payload_digest", place.alias("place")), "archive-payloads")
    firsts = known.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = written(firsts.select(F.col("payload_digest").alias("digest"), "first"), "archive-firsts")
    copies = known.join(firsts, F.col("payload_digest") == F.col("digest")).where("record_id != first.record_id")
    return written(copies.select(F.col("record_id").alias("copy"), "first"), "archive-revisits")


def _member(header: Column, block: Column) -> Column:
    """A WARC record as a compressed member of its own, without the zero byte at its end."""

    @F.arrow_udf("binary")
    def members(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for headers, blocks in batches:
            found = []
            for header, block in zip(headers, blocks):
                raw = header.as_py().encode() + block.as_py() + b"\r\n\r\n"
                packed = gzip.compress(raw, 6, mtime=0)
                # A member ends with the highest byte of its length.  From 16 MB on that is not zero; an empty member then follows.
                found.append((packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0))[:-1])
            yield pa.array(found, pa.binary())

    return members(header, block)


def write_warc(records: DataFrame, copies: DataFrame, folder: str) -> None:
    """Write ``records`` (from ``described``) to WARC archives in the new ``folder``, those in ``copies`` (from ``revisits``) as revisits."""
    rows = records.join(broadcast_if_small(copies, 1_000_000), F.col("record_id") == F.col("copy"), "left")
    again = F.col("first").isNotNull()
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    bracketed = lambda c: F.concat(F.lit("<"), c, F.lit(">"))
    one_line = lambda c: F.regexp_replace(c, r"[\x00-\x20\x7F]", "%20")
    fields = {
        "WARC-Type": F.when(again, "revisit").otherwise(F.col("type")),
        "WARC-Record-ID": bracketed(F.col("record_id")),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(F.col("type") != "warcinfo", one_line(F.col("url"))),
        "WARC-IP-Address": F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]+$") & (F.col("type") != "warcinfo"), F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": bracketed(F.col("first.record_id")),
        "WARC-Refers-To-Target-URI": one_line(F.col("first.url")),
        "WARC-Refers-To-Date": F.col("first.date"),
        "X-Payload-Length": F.col("payload_length").cast("string"),
        "X-Source-ID": F.col("source_id"),
        "X-Refers-To-Source-ID": F.col("first.source_id"),
        "Content-Type": F.when(F.octet_length("head") > 0, "application/http; msgtype=response").otherwise(F.col("mime")),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null, and thus left out, where there is no value
    header = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))
    # Written as text whose line ends are the missing zero bytes.
    rows.select(_member(header, block).cast("string")).write.option("lineSep", "\0").text(folder)
    _name_archives(records.sparkSession, folder)


def _name_archives(spark: SparkSession, folder: str) -> None:
    """Give the files that Spark has just written in ``folder`` the ending of compressed WARC archives."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in files.listStatus(hadoop.Path(folder)):
        name = file.getPath().getName()
        if name.startswith("part-"):
            files.rename(file.getPath(), hadoop.Path(folder, name.partition(".")[0] + ".warc.gz"))


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, source_header: str | None = None) -> DataFrame:
    """Convert the ARC archives of a folder to WARC archives in a new folder and return their records, read back from there.

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes, the record with the smallest numeric source_id is written whole; ties, and records
    without such a number, which come last, go by archive and position.  Records behind damage in an archive are missing; ``read_arc``
    lists such archives.  Archives without records, or an empty folder, give none.
    """
    records = described(read_arc(archive_files(spark, arc_folder)), source_header)
    write_warc(records, revisits(records, F.col("source_id").try_cast("long")), warc_folder)
    return read_warc(archive_files(spark, warc_folder))
