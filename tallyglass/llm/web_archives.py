"""Write pages as WARC records in ZIP packages, and read the records back without extracting the packages.

Packages follow the WACZ layout. Members are stored rather than deflated, so they can be read directly
by byte offset::

    archive/data.warc.gz    WARC records, each compressed as a separate gzip member
    indexes/index.cdxj      one line per record: URL key, timestamp, and JSON with member, offset and length
    datapackage.json        the sizes and hashes of the other members

Reading takes three distributed steps, all using range reads: list each package's members from its central
directory, look up record offsets in the indexes, and fetch runs of nearby records.
This lets many tasks read one large package, and filtering the index skips unneeded records.
"""

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    sha1,
    when,
)

from tallyglass.plans.skew import broadcast_if_small, salted_join
from tallyglass.sources.storage import (
    to_arrow_uri,
    ensure_checkpoint_dir,
    glob_paths,
    new_scratch_path,
    whole_file,
)


class ZipRecord(NamedTuple):
    """Layout of a ZIP record: its signature, fixed size, and a struct format for the fields used here."""

    signature: bytes
    size: int
    fields: str


END_OF_DIRECTORY = ZipRecord(b"PK\x05\x06", 22, "<12xIIH")
ZIP64_LOCATOR = ZipRecord(b"PK\x06\x07", 20, "<8xQ")
ZIP64_END_OF_DIRECTORY = ZipRecord(b"PK\x06\x06", 56, "<40xQQ")
DIRECTORY_ENTRY = ZipRecord(b"PK\x01\x02", 46, "<8xHH8xIIHHH8xI")
LOCAL_HEADER = ZipRecord(b"PK\x03\x04", 30, "<26xHH")
ZIP64_EXTRA_ID = 0x0001
IN_ZIP64_EXTRA = 0xFFFFFFFF
UTF8_NAME_FLAG = 0x0800

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"

_READ_BYTES = 1 << 20
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "content_encoding": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _build_warc_record(page: dict, url: str, captured_at: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with HTTP headers but no payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    is_revisit = page["original_id"] is not None
    block = http_header.encode() + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original_id"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _write_package(
    stream: pa.NativeFile, pages: Iterable[dict], captured_at: str
) -> int:
    """Stream pages into one package and return the number of records written."""
    timestamp = "".join(filter(str.isdigit, captured_at))
    lines, offset, checksum = [], 0, hashlib.sha256()
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(
            zipfile.ZipInfo(WARC_MEMBER), "w", force_zip64=True
        ) as member:
            for page in pages:
                url = quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
                record = gzip.compress(
                    _build_warc_record(page, url, captured_at), compresslevel=4, mtime=0
                )
                member.write(record)
                checksum.update(record)
                host, _, path = url.lower().split("://")[-1].partition("/")
                entry = {
                    "url": url,
                    "filename": WARC_MEMBER.split("/")[1],
                    "offset": offset,
                    "length": len(record),
                }
                lines.append(
                    f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps(entry)}\n"
                )
                offset += len(record)

        index = "".join(sorted(lines)).encode()
        package.writestr(zipfile.ZipInfo(INDEX_MEMBER), index)
        members = (WARC_MEMBER, offset, checksum), (
            INDEX_MEMBER,
            len(index),
            hashlib.sha256(index),
        )
        resources = [
            {
                "name": path.split("/")[1],
                "path": path,
                "bytes": size,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for path, size, digest in members
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(lines)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    package_records: int = 100_000,
) -> DataFrame:
    """Write one record per page to packages in a new folder, and return each ``package`` with its ``n_records``.

    The payload is ``html`` in UTF-8, with null treated as empty. Payloads of at least 1,000 bytes are
    deduplicated: the page with the largest ``page_id`` gets the response record and the others get revisit
    records. Null ids sort lowest, duplicate rows each get a record of the same type, and a null ``url`` is
    written as about:blank. Long pages are not truncated. Other columns are ignored, and empty input produces
    no packages. The returned listing is also saved as the table ``<folder>/packages``.
    """
    spark = pages.sparkSession
    if glob_paths(spark, f"{folder}/*"):
        raise ValueError(f"{folder} is not empty")
    ensure_checkpoint_dir(spark)
    folder_uri = to_arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for package_number, first_row in zip(count(), rows):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{package_number:04d}.wacz"
            )
            with whole_file(folder_uri, name) as stream:
                n_records = _write_package(
                    stream,
                    chain([first_row], islice(rows, package_records - 1)),
                    captured_at,
                )
            yield pa.record_batch(
                {"package": [f"{folder_uri}/{name}"], "n_records": [n_records]}
            )

    payloads = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumns({"digest": sha1("payload"), "size": F.length("payload")})

    # Group only ids and digests. The checkpoint lets Spark split a join skewed by a heavily duplicated payload.
    eligible = (
        payloads.filter(col("size") >= MIN_REVISIT_BYTES)
        .select("page_id", "digest")
        .distinct()
        .checkpoint()
    )
    originals = (
        eligible.groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
        .checkpoint()
    )
    revisits = (
        salted_join(eligible, originals, ["digest"])
        .filter(~col("page_id").eqNullSafe(col("original_id")))
        .select(
            col("page_id").alias("revisit_id"),
            col("digest").alias("revisit_digest"),
            "original_id",
        )
        .checkpoint()
    )
    join_condition = [
        col("page_id").eqNullSafe(col("revisit_id")),
        col("digest") == col("revisit_digest"),
    ]
    listing = (
        payloads.join(
            broadcast_if_small(revisits, revisits.count()), join_condition, "left"
        )
        .select("page_id", "url", "payload", "digest", "size", "original_id")
        .mapInArrow(write_partition, "package string, n_records bigint")
    )
    listing.write.parquet(f"{folder}/packages")
    return spark.read.schema(listing.schema).parquet(f"{folder}/packages")


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, re-raising parse errors as a ValueError that names the package."""
    file_system, path = FileSystem.from_uri(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, struct.error, zlib.error) as error:
            raise ValueError(f"{package} cannot be read: {error}") from error


def _unpack(record: ZipRecord, data: bytes, offset: int = 0) -> tuple:
    if not data.startswith(record.signature, offset):
        raise ValueError(
            f"the ZIP record {record.signature!r} is not where it should be"
        )
    return struct.unpack_from(record.fields, data, offset)


def _read_central_directory(file: pa.NativeFile) -> bytes:
    tail_size = min(file.size(), ZIP64_LOCATOR.size + END_OF_DIRECTORY.size + 0xFFFF)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The ZIP comment may itself contain the signature, so find the end record whose comment ends exactly at EOF.
    pos = len(tail) - END_OF_DIRECTORY.size + 1
    while (pos := tail.rfind(END_OF_DIRECTORY.signature, 0, max(0, pos + 3))) >= 0:
        size, offset, comment_size = _unpack(END_OF_DIRECTORY, tail, pos)
        if pos + END_OF_DIRECTORY.size + comment_size == len(tail):
            locator = tail[max(0, pos - ZIP64_LOCATOR.size) : pos]
            if locator.startswith(ZIP64_LOCATOR.signature):
                (zip64_offset,) = _unpack(ZIP64_LOCATOR, locator)
                size, offset = _unpack(
                    ZIP64_END_OF_DIRECTORY,
                    file.read_at(ZIP64_END_OF_DIRECTORY.size, zip64_offset),
                )
            return file.read_at(size, offset)
    raise ValueError("it has no ZIP directory")


def _iter_zip_members(file: pa.NativeFile) -> Iterator[dict]:
    directory, pos = _read_central_directory(file), 0
    while pos < len(directory):
        flags, method, size, raw_size, name_size, extra_size, comment_size, offset = (
            _unpack(DIRECTORY_ENTRY, directory, pos)
        )
        pos += DIRECTORY_ENTRY.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & UTF8_NAME_FLAG else "cp437"
        )
        extra = directory[pos + name_size : pos + name_size + extra_size]
        pos += name_size + extra_size + comment_size

        while len(extra) >= 4:
            extra_id, length = struct.unpack_from("<HH", extra)
            if extra_id == ZIP64_EXTRA_ID:
                # The ZIP64 extra field holds only the values that overflowed their 32-bit fields, in this order.
                zip64 = list(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                raw_size, size, offset = (
                    zip64.pop(0) if n == IN_ZIP64_EXTRA else n
                    for n in (raw_size, size, offset)
                )
            extra = extra[4 + length :]
        local_sizes = _unpack(LOCAL_HEADER, file.read_at(LOCAL_HEADER.size, offset))
        start = offset + LOCAL_HEADER.size + sum(local_sizes)
        yield {"member": name, "method": method, "start": start, "size": size}


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the URIs of a folder's .wacz and .zip files as ``package``, without opening the files."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    files = reader.load(folder)
    return files.select(
        regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("package")
    )


def list_package_members(packages: DataFrame) -> DataFrame:
    """List every ``member`` of each ``package`` with its compression ``method``, ``start`` offset and ``size``."""

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (
            package for batch in batches for package in batch["package"].to_pylist()
        ):
            with _open_package(package) as file:
                if members := [
                    {"package": package, **member} for member in _iter_zip_members(file)
                ]:
                    yield pa.RecordBatch.from_pylist(members)

    return (
        packages.select("package")
        .repartition(packages.sparkSession.sparkContext.defaultParallelism, "package")
        .mapInArrow(
            list_members,
            "package string, member string, method bigint, start bigint, size bigint",
        )
    )


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress a deflate stream or concatenated gzip members."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield the index lines that start within a split's byte range. A compressed index is a single split."""
    pos = max(0, split["split_start"] - 1)
    end = split["start"] + split["size"]
    offsets = range(split["start"] + pos, end, _READ_BYTES)
    chunks = (
        file.read_at(min(_READ_BYTES, end - offset), offset) for offset in offsets
    )
    if split["method"] != zipfile.ZIP_STORED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if split["member"].endswith(".gz"):
        chunks = _inflate(chunks, zlib.MAX_WBITS | 16)

    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if split["split_end"] is not None and pos >= split["split_end"]:
                return
            if pos >= split["split_start"]:
                yield line
            pos += len(line) + 1


def read_record_index(packages: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the packages' CDXJ indexes into one row per record: ``package``, ``url``, ``start`` and ``length``.

    Fails if an entry points to a missing or deflated member, or outside the bounds of its member.
    """
    spark = packages.sparkSession
    ensure_checkpoint_dir(spark)
    members = list_package_members(packages).checkpoint()

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            archives = {
                archive["member"].rsplit("/", 1)[-1]: archive
                for archive in split["archives"] or []
            }
            with _open_package(split["package"]) as file:
                lines = (
                    line
                    for line in _read_index_lines(file, split)
                    if line.strip() and not line.startswith(b"!")
                )
                while entries := [
                    json.loads(line.split(b" ", 2)[-1])
                    for line in islice(lines, 10_000)
                ]:
                    yield pa.RecordBatch.from_pylist(
                        [
                            _locate_record(entry, archives, split["package"])
                            for entry in entries
                        ]
                    )

    is_index = col("member").rlike(r"\.cdxj?(\.gz)?$")
    stored_members = (
        members.filter(~is_index & (col("method") == zipfile.ZIP_STORED))
        .groupBy("package")
        .agg(collect_list(F.struct("member", "start", "size")).alias("archives"))
    )
    is_splittable = (col("method") == zipfile.ZIP_STORED) & ~col("member").endswith(
        ".gz"
    )
    max_split_start = when(is_splittable, col("size") - 1).otherwise(0)
    return (
        members.filter(is_index & (col("size") > 0))
        .join(stored_members, "package", "left")
        .withColumn(
            "split_start", explode(sequence(lit(0), max_split_start, lit(split_bytes)))
        )
        .withColumn("split_end", when(is_splittable, col("split_start") + split_bytes))
        .repartition(
            spark.sparkContext.defaultParallelism, "package", "member", "split_start"
        )
        .mapInArrow(
            read_splits, "package string, url string, start bigint, length bigint"
        )
    )


def _locate_record(entry: dict, archives: dict[str, dict], package: str) -> dict:
    offset = int(entry["offset"])
    length = int(entry["length"])
    archive = archives.get(entry["filename"].rsplit("/", 1)[-1])
    if archive is None or not 0 <= offset <= offset + length <= archive["size"]:
        raise ValueError(
            f"no stored member holds bytes {offset} to {offset + length} of {entry['filename']}"
        )
    return {
        "package": package,
        "url": entry.get("url") or "",
        "start": archive["start"] + offset,
        "length": length,
    }


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, headers keyed by lowercase name, and body."""
    header, *body = re.split(rb"\r?\n\r?\n", data, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return start_line, fields, b"".join(body)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, which may be truncated.

    Some crawlers decode the body but keep the Transfer-Encoding header; such bodies are returned unchanged.
    """
    chunks, pos = [], 0
    while (header := _CHUNK_HEADER_PATTERN.match(body, pos)) and (
        size := int(header[1], 16)
    ):
        pos = header.end() + size
        chunks.append(body[header.end() : pos])
    return b"".join(chunks) if chunks or header else body


def _parse_record(data: bytes) -> dict:
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, zlib.MAX_WBITS | 16)
    version, fields, content = _parse_message(data)
    if not version.startswith("WARC/") or len(content) < int(fields["content-length"]):
        raise ValueError("an index entry does not point to a whole WARC record")
    status_line = ""
    http_fields = {}
    body = content[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        status_line, http_fields, body = _parse_message(body)
    status_match = re.match(r"HTTP/\S+ +([0-9]{3})", status_line)
    page_id = fields.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to_record": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "http_status": int(status_match[1]) if status_match else None,
        "content_type": (http_fields if status_line else fields).get("content-type"),
        "content_encoding": http_fields.get("content-encoding"),
        "payload": (
            _decode_chunked_body(body)
            if "chunked" in http_fields.get("transfer-encoding", "").lower()
            else body
        ),
    }


def read_records(index: DataFrame, run_bytes: int = 4 << 20) -> DataFrame:
    """Fetch the records listed by ``read_record_index``. Filter the index first to read a subset.

    The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to_record``,
    ``stated_digest``, ``http_status``, ``content_type``, ``content_encoding`` and ``payload``. Payloads are
    dechunked but keep their content encoding, and are empty for revisits. Records that start in the same
    ``run_bytes`` block of a package are fetched with one range read. Fails on a corrupt record.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (package, _), run in groupby(rows, itemgetter(0, 1)):
            ranges = [(start, start + length) for _, _, start, length in run]
            run_start = ranges[0][0]
            with _open_package(package) as file:
                data = file.read_at(
                    max(end for _, end in ranges) - run_start, run_start
                )
                records = [
                    _parse_record(data[start - run_start : end - run_start])
                    for start, end in ranges
                ]
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    return (
        index.select(
            "package", floor(col("start") / run_bytes).alias("run"), "start", "length"
        )
        .repartition(
            int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "package",
            "run",
        )
        .sortWithinPartitions("package", "start")
        .mapInArrow(
            fetch_records,
            "page_id bigint, url string, record_id string, record_type string, refers_to_record string, "
            "stated_digest string, http_status int, content_type string, content_encoding string, payload binary",
        )
    )


def payload_report(records: DataFrame) -> DataFrame:
    """Return the payload size and SHA-1 of each record, resolving revisits to the responses they refer to."""
    ensure_checkpoint_dir(records.sparkSession)
    payload_stats = records.select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    ).checkpoint()

    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        payload_stats.filter(~is_revisit)
        .select(
            col("record_id").alias("refers_to_record"),
            col("page_id").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
        )
        .join(
            payload_stats.filter(is_revisit).select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .dropDuplicates(["refers_to_record"])
        .checkpoint()
    )
    revisits = (
        payload_stats.filter(is_revisit)
        .drop("payload_bytes", "payload_digest")
        .join(originals, "refers_to_record", "left")
    )
    return (
        payload_stats.filter(~is_revisit)
        .unionByName(revisits, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages in ``data_dir``, read the records back, and return their payload report."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    packages = write_packages(pages, output or new_scratch_path(spark, "web-archives"))
    return payload_report(read_records(read_record_index(packages)))
