"""Read and write WACZ web archives: ZIP packages with WARC files in `archive/` and CDXJ indexes in `indexes/`.

WARC files are stored without ZIP compression and each record is compressed separately, so packages never need to be
extracted. The reader finds members in the ZIP central directory, converts index lines to byte ranges, distributes
them across the cluster, and reads only those ranges. This lets many tasks read one large package. An unindexed WARC
file is scanned once to find its record ranges.

Executors open packages through PyArrow, so they can be on a shared mount, in HDFS or in an object store. The
session's S3 settings are passed to the tasks.
"""

import gzip
import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.arrays import run_bounds
from flowlens.llm.blocks import arrow_schema, block_slices, text_or_empty
from flowlens.llm.warc import (
    GZIP_WINDOW,
    format_index_line,
    format_record,
    gzipped_record_lengths,
    parse_index_line,
    parse_record,
    plain_record_lengths,
)
from flowlens.llm.zips import STORED, Member, inflate, list_members, read_member
from flowlens.operators.joins import skew_join
from flowlens.session import get_shuffle_partitions
from flowlens.storage.direct import direct_access, get_s3_options
from flowlens.storage.files import Folder
from flowlens.storage.scratch import Workspace, materialize

PACKAGE_BYTES = 2**30
PACKAGE_RECORDS = 200_000
STRIPE_BYTES = 2**20
INDEX_BATCH_ROWS = 10_000
UNKNOWN_DATE = datetime(1970, 1, 1)
GZIP_LEVEL = 4
# Broadcast the duplicate payload table up to this size to avoid shuffling the HTML.
MAX_BROADCAST_BYTES = 2**24
ROW_OVERHEAD_BYTES = 96

WARC_NAME = "data.warc.gz"
WARC_MEMBER = re.compile(r"(.*/)?[^./][^/]*\.warc(\.gz)?")
INDEX_MEMBER = re.compile(r"indexes/.*\.cdxj?(\.gz)?")

PACKAGES_SCHEMA = "path string, n_records long"
LOCATIONS_SCHEMA = "path string, offset long, length long, gzipped boolean"
RECORDS_SCHEMA = """
    path string, offset long, record_id string, record_type string, page_id long, url string, date string,
    refers_to_record string, payload_digest string, payload binary
"""


def write_packages(
    pages: DataFrame,
    folder: str,
    date: datetime = UNKNOWN_DATE,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per `(page_id, url, html)` row to packages in `folder`, and return `(path, n_records)`.

    Payloads are deduplicated: the page with the highest id is written as a response and the others as revisits. Null
    ids sort lowest. Ties are broken by URL, so a revisit can refer to its own page id. Null HTML becomes an empty
    payload, and a null URL is replaced by the page id. Duplicate rows produce duplicate records. Extra columns are
    ignored, and empty input produces no packages. Large pages are never split across records.

    Each task attempt writes its own files, and the result lists only those from committed attempts. Read the listed
    packages rather than the whole folder, which may contain orphan files from lost executors.
    Tasks write through PyArrow, so a folder that fails the `direct_access` check is rejected up front.
    """
    target = Folder(pages.sparkSession, folder)
    target.create()
    direct_access(pages.sparkSession, folder)
    normalized_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    hashed_df = normalized_df.withColumn("content", F.unhex(F.sha2("html", 256)))
    page_key = F.struct("page_id", "url")
    latest_df = hashed_df.groupBy("content").agg(
        F.max(page_key).alias("latest"), F.count("*").alias("pages")
    )
    revisit_target = F.when(page_key != F.col("latest"), F.col("latest")).alias(
        "original"
    )
    write_fn = partial(
        _write_partition,
        _get_storage(pages),
        target.target_uri(),
        date,
        package_bytes,
        arrow_schema(PACKAGES_SCHEMA),
    )
    with Workspace() as workspace:
        duplicates_df = workspace.store(
            latest_df.filter(F.col("pages") > 1).drop("pages")
        )
        joined_df = skew_join(
            hashed_df, _broadcast_if_small(duplicates_df), "content", "left"
        )
        records = joined_df.select(
            "page_id",
            "url",
            F.col("html").cast("binary").alias("payload"),
            revisit_target,
        )
        return workspace.keep(
            workspace.store(records.mapInArrow(write_fn, PACKAGES_SCHEMA))
        )


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.wacz` and `.zip` file in a folder, for packages without a manifest.

    Mount points are resolved to their underlying location. A folder that fails the `direct_access` check is rejected.
    """
    direct_access(spark, folder)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{wacz,zip}"
    )
    return reader.load(unquote(Folder(spark, folder).target_uri())).select(
        F.col("_metadata.file_path").alias("path")
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return `(path, offset, length, gzipped)` for each record, with offsets relative to the start of its package.

    Indexed WARC files contribute only their indexed records, and unindexed files contribute all records. WARC files
    can be in any directory of the package, and hidden files are ignored. Null paths are skipped and duplicate paths
    are read once. A task fails with the package path and the cause if the package is corrupt, or if one of its WARC
    files is compressed as a whole, which prevents range reads.
    """
    paths = (
        packages.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(packages.sparkSession), "path")
        .distinct()
    )
    return paths.mapInArrow(
        partial(
            _locate_partition_records,
            _get_storage(packages),
            arrow_schema(LOCATIONS_SCHEMA),
        ),
        LOCATIONS_SCHEMA,
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Read the main fields and payload of the record at each location, verifying the payload digest.

    Nearby records are fetched in a single range read. Revisit records have no payload of their own.
    """
    striped_df = locations.select(
        "path",
        "offset",
        "length",
        "gzipped",
        F.expr(f"offset div {STRIPE_BYTES} AS stripe"),
    )
    # Location rows are tiny compared with the data they point to, so Spark must not coalesce these partitions.
    partitioned_df = striped_df.repartition(
        get_shuffle_partitions(locations.sparkSession), "path", "stripe"
    )
    read_fn = partial(
        _read_partition, _get_storage(locations), arrow_schema(RECORDS_SCHEMA)
    )
    return partitioned_df.sortWithinPartitions("path", "offset").mapInArrow(
        read_fn, RECORDS_SCHEMA
    )


def summarize_captures(records: DataFrame) -> DataFrame:
    """Return `(page_id, payload_bytes, payload_digest, record_type, refers_to)` for each response and revisit.

    A revisit gets the payload size and page id of the response it refers to, or nulls if that response was not read.
    """
    payload_size = F.length("payload").cast("long").alias("payload_bytes")
    capture_records = records.filter(F.col("record_type").isin("response", "revisit"))
    captures = materialize(
        capture_records.select(
            "page_id",
            payload_size,
            "payload_digest",
            "record_type",
            "record_id",
            "refers_to_record",
        )
    )
    responses = captures.filter(F.col("record_type") == "response")
    response_lookup = responses.groupBy(
        F.col("record_id").alias("refers_to_record")
    ).agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("page_id").alias("refers_to"),
    )
    revisits = captures.filter(F.col("record_type") == "revisit").drop("payload_bytes")
    resolved_revisits = skew_join(revisits, response_lookup, "refers_to_record", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id", "refers_to_record"
    )


def _broadcast_if_small(duplicates_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the duplicate payload table is small, otherwise a shuffle hash hint.

    The size is estimated from the rows because URLs compress too well for file size to be reliable.
    """
    size_bytes = (
        duplicates_df.agg(
            F.sum(F.octet_length(text_or_empty("latest.url")) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return duplicates_df.hint(
        "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


@dataclass(frozen=True)
class _Storage:
    """Resolves and opens package URIs on executors, using the session's settings from `get_s3_options`."""

    s3: Mapping[str | None, Mapping[str, str]]

    def resolve(self, uri: str) -> tuple[FileSystem, str]:
        uri = re.sub(r"^s3[an]:", "s3:", uri)
        parsed_uri = urlsplit(uri)
        if parsed_uri.scheme == "s3" and (
            options := self.s3.get(parsed_uri.netloc, self.s3[None])
        ):
            return S3FileSystem(**options), parsed_uri.netloc + unquote(parsed_uri.path)
        return FileSystem.from_uri(uri)

    @contextmanager
    def opened(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a package for range reads. Errors caused by invalid content are re-raised with the package path."""
        filesystem, fs_path = self.resolve(path)
        with filesystem.open_input_file(fs_path) as file:
            try:
                yield file
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(f"cannot read {path}: {error}") from error


def _get_storage(df: DataFrame) -> _Storage:
    return _Storage(get_s3_options(df.sparkSession))


def _write_partition(
    storage: _Storage,
    folder: str,
    date: datetime,
    package_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[block] for batch in batches for block in block_slices(batch["payload"])
    )
    pages = chain.from_iterable(block.to_pylist() for block in blocks)
    for first_page in pages:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        filesystem, fs_path = storage.resolve(path)
        with filesystem.open_output_stream(fs_path) as stream, zipfile.ZipFile(
            stream, "w"
        ) as package:
            n_records = _fill_package(
                package, chain([first_page], pages), date, package_bytes
            )
        yield pa.record_batch([[path], [n_records]], schema)


def _fill_package(
    package: zipfile.ZipFile, pages: Iterator[dict], date: datetime, package_bytes: int
) -> int:
    """Write pages until the package reaches its size or record limit, and return the number of records written."""
    index_lines: list[str] = []

    def iter_compressed_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record, entry = format_record(page, date)
            compressed = gzip.compress(record, GZIP_LEVEL, mtime=0)
            location = {
                "filename": WARC_NAME,
                "offset": offset,
                "length": len(compressed),
            }
            index_lines.append(format_index_line(entry | location, date))
            yield compressed
            offset += len(compressed)
            if offset >= package_bytes or len(index_lines) >= PACKAGE_RECORDS:
                return

    resources = [
        _add_member(package, f"archive/{WARC_NAME}", iter_compressed_records())
    ]
    resources.append(
        _add_member(
            package, "indexes/index.cdxj", ["".join(sorted(index_lines)).encode()]
        )
    )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    _add_member(package, "datapackage.json", [json.dumps(manifest, indent=1).encode()])
    return len(index_lines)


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _locate_partition_records(
    storage: _Storage, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with storage.opened(path) as file:
            locations = _iter_record_ranges(file)
            while location_batch := list(islice(locations, INDEX_BATCH_ROWS)):
                yield pa.record_batch(
                    [[path] * len(location_batch), *map(list, zip(*location_batch))],
                    schema,
                )


def _iter_record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int, bool]]:
    members = list_members(file)
    warcs = [member for member in members if WARC_MEMBER.fullmatch(member.name)]
    indexes = [member for member in members if INDEX_MEMBER.fullmatch(member.name)]
    warcs_by_name = {warc.name: warc for warc in warcs}
    indexed_warcs = set()
    lines = chain.from_iterable(_iter_index_lines(file, index) for index in indexes)
    for name, offset, length in filter(None, map(parse_index_line, lines)):
        if not (
            warc := warcs_by_name.get(f"archive/{name}") or warcs_by_name.get(name)
        ):
            raise ValueError(f"the index names {name}, which the package lacks")
        indexed_warcs.add(warc)
        yield _to_package_range(warc, offset, length)
    for warc in warcs:
        if warc not in indexed_warcs:
            yield from _scan_record_ranges(file, warc)


def _scan_record_ranges(
    file: pa.NativeFile, warc: Member
) -> Iterator[tuple[int, int, bool]]:
    if warc.method != STORED:
        raise ValueError(f"{warc.name} is not stored as it is")
    stream = pa.BufferedInputStream(
        file.get_stream(warc.start, warc.length), STRIPE_BYTES
    )
    offset = 0
    for length in (
        gzipped_record_lengths(stream)
        if warc.name.endswith(".gz")
        else plain_record_lengths(stream)
    ):
        yield _to_package_range(warc, offset, length)
        offset += length


def _to_package_range(warc: Member, offset: int, length: int) -> tuple[int, int, bool]:
    if warc.method != STORED:
        raise ValueError(f"{warc.name} is not stored as it is")
    if not 0 <= offset < offset + length <= warc.length:
        raise ValueError(f"a record lies outside {warc.name}, or is cut off")
    return warc.start + offset, length, warc.name.endswith(".gz")


def _iter_index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    chunks = read_member(file, index)
    partial_line = b""
    for chunk in inflate(chunks, GZIP_WINDOW) if index.name.endswith(".gz") else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_partition(
    storage: _Storage, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stripe_bounds = run_bounds(
            pc.dictionary_encode(batch["path"]).indices.to_numpy(),
            batch["stripe"].to_numpy(),
        )
        for start, stop in zip(stripe_bounds, stripe_bounds[1:]):
            yield pa.RecordBatch.from_pylist(
                _read_stripe(storage, batch[start:stop].to_pylist()), schema
            )


def _read_stripe(storage: _Storage, locations: list[dict]) -> list[dict]:
    start = locations[0]["offset"]
    end = max(location["offset"] + location["length"] for location in locations)
    with storage.opened(locations[0]["path"]) as file:
        stripe = file.read_at(end - start, start)
        records = []
        for location in locations:
            relative_offset = location["offset"] - start
            data = stripe[relative_offset : relative_offset + location["length"]]
            records.append(
                location
                | parse_record(
                    zlib.decompress(data, GZIP_WINDOW) if location["gzipped"] else data
                )
            )
        return records
