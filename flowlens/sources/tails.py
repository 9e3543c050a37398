"""Incrementally read lines appended to log files, tracking each file across log rotation.

A *bookmark* records a file's `file_id`, its current name (`file`), the byte `offset` and number of `lines` read so far,
and a fingerprint (`mark`): a checksum of the file's first bytes and the bytes just before the offset. A server writes
to an active log with a fixed name and renames it when it is full, possibly more than once, so bookmarks are matched to
a server's files by fingerprint. A file is skipped without being opened only if it has been rotated and its name, size
and modification time still match its bookmark.

A file may also be compressed during rotation. Its bookmark is then matched against the decompressed bytes, and the
remainder is read in one pass. After that the bookmark refers to the compressed bytes, so later renames do not require
decompression.
"""

import hashlib
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowlens.operators.joins import skew_join
from flowlens.session import get_shuffle_partitions
from flowlens.storage.direct import direct_access, get_relative_path
from flowlens.storage.scratch import Workspace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACTIVE_LOG_NAME = "server.log"
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")
UNSUPPORTED_SUFFIX_PATTERN = r"\.(xz|zip)\z"
FINGERPRINT_BYTES = 1024
BLOCK_BYTES = 16 * 2**20
READ_AHEAD_BYTES = 2**16

TEXT, LONG = pa.string(), pa.int64()
BOOKMARK_FIELDS = dict(
    file_id=TEXT,
    file=TEXT,
    is_live=pa.bool_(),
    modified=LONG,
    offset=LONG,
    lines=LONG,
    mark=TEXT,
)
FILE_POSITION_SCHEMA = pa.schema(
    {**BOOKMARK_FIELDS, "size": LONG, "end_mark": TEXT, "unpack": pa.bool_()}
)
LINE_SCHEMA = pa.schema(
    {
        "file_id": TEXT,
        "block": LONG,
        "index": LONG,
        "line": TEXT,
        "offset": LONG,
        "mark": TEXT,
    }
)


def read_appended_lines(
    spark: SparkSession,
    work: Workspace,
    folder: str,
    bookmarks: DataFrame | None,
    live_name: str = ACTIVE_LOG_NAME,
) -> tuple[DataFrame, DataFrame]:
    """Return new lines `(file_id, line_no, line)` from `<folder>/<server>/<live_name>*` and the changed bookmarks.

    Lines are numbered from 1 and terminated by a line feed. An unterminated last line in an active log is deferred to
    the next call. Large byte ranges are read in parallel blocks, while a gzip, bzip2 or Zstandard file is streamed by
    a single task. A compressed file is deferred if it is truncated or its uncompressed original still exists, as is
    any file renamed during the read. A corrupt compressed file raises an error, and xz and ZIP files are ignored.
    The results are valid for the lifetime of the workspace.
    """
    reader = LogFileReader(
        *direct_access(spark, folder), live_name, BLOCK_BYTES, uuid.uuid4().hex
    )
    listing = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=f"{live_name}*"
    )
    path = F.substring(
        get_relative_path(spark, folder, F.col("_metadata.file_path")), 2, 2**30
    )
    metadata_cols = F.col("length").alias("size"), F.unix_millis(
        "modificationTime"
    ).alias("modified")
    files = listing.select(path.alias("file"), *metadata_cols).where(
        ~F.col("file").rlike(UNSUPPORTED_SUFFIX_PATTERN)
    )
    if bookmarks is None:
        bookmarks = spark.createDataFrame(pa.schema(BOOKMARK_FIELDS).empty_table())
    combined = files.unionByName(
        bookmarks.select(*BOOKMARK_FIELDS), allowMissingColumns=True
    )
    by_server = combined.withColumn(
        "server", F.regexp_replace("file", r"[^/]*\z", "")
    ).groupBy("server")
    positions = work.store(
        by_server.applyInArrow(
            lambda group: reader.place(group), from_arrow_schema(FILE_POSITION_SCHEMA)
        )
    )

    max_start = F.when(F.col("unpack"), F.col("offset")).otherwise(F.col("size") - 1)
    block_starts = F.explode(F.sequence("offset", max_start, F.lit(BLOCK_BYTES)))
    blocks = positions.where(max_start >= F.col("offset")).withColumn(
        "block", block_starts
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(spark), "file_id", "block"
    )
    raw_lines = work.store(
        repartitioned.mapInArrow(reader.read_blocks, from_arrow_schema(LINE_SCHEMA))
    )

    block_stats = raw_lines.groupBy("file_id", "block").agg(
        F.count("line").alias("added"), F.max(F.struct("offset", "mark")).alias("end")
    )
    file_window = Window.partitionBy("file_id")
    running_count = F.sum("added").over(file_window.orderBy("block")).alias("so_far")
    is_complete = (
        F.bool_and(F.col("end.mark").isNotNull()).over(file_window).alias("is_whole")
    )
    complete_stats = block_stats.select("*", running_count, is_complete).where(
        "is_whole"
    )
    block_ends = complete_stats.join(positions.select("file_id", "lines"), "file_id")
    block_ends = work.store(
        block_ends.select(
            "file_id",
            "block",
            "added",
            "end",
            (F.col("lines") + F.col("so_far")).alias("last"),
        )
    )

    line_no = F.col("last") - F.col("added") + F.col("index") + 1
    joined = skew_join(
        raw_lines.dropna(subset="line"), block_ends, ["file_id", "block"]
    )
    lines = joined.select("file_id", line_no.alias("line_no"), "line")
    file_ends = block_ends.groupBy("file_id").agg(
        F.max("end").alias("end"), F.max("last").alias("last")
    )
    update_sources = {"offset": "end.offset", "mark": "end.mark", "lines": "last"}
    updated_cols = {
        name: F.coalesce(source, name) for name, source in update_sources.items()
    }
    updated_bookmarks = positions.join(file_ends, "file_id", "left").withColumns(
        updated_cols
    )
    return lines, updated_bookmarks.where(F.col("offset") > 0).select(*BOOKMARK_FIELDS)


@dataclass(frozen=True)
class LogFileReader:
    """Executor-side file operations for one incremental read. `call` is a salt that makes new file ids unique."""

    filesystem: FileSystem
    root: str
    live_name: str
    block_bytes: int
    call: str

    def place(self, group: pa.Table) -> pa.Table:
        """Assign an existing or new bookmark to each changed file. `group` holds one server's files and bookmarks.

        A bookmark whose file is missing is retained for later matching. If its file name has been reused, it is given
        a unique placeholder name.
        """
        rows = group.to_pylist()
        files = {
            (row["file"], row["size"], row["modified"]): row
            for row in rows
            if row["size"]
        }
        bookmarks = {
            (row["file"], row["offset"], row["modified"]): row
            for row in rows
            if row["file_id"]
        }
        unchanged = {
            key
            for key in files.keys() & bookmarks.keys()
            if not bookmarks[key]["is_live"]
        }
        unmatched = sorted(
            (bookmarks[key] for key in bookmarks.keys() - unchanged),
            key=lambda row: -row["offset"],
        )
        changed = [files[key] for key in sorted(files.keys() - unchanged)]
        positions = []
        file_names = {name for name, _, _ in files}
        matches = [
            (file, self._claim(file, unmatched))
            for file in sorted(changed, key=self._is_live)
        ]
        for file, bookmark in matches:
            if decompress := not bookmark and file["file"].endswith(
                COMPRESSED_SUFFIXES
            ):
                if file["file"].rpartition(".")[0] in file_names:
                    continue
                bookmark = self._claim_unpacked(file, unmatched)
            if not bookmark:
                file_id = hashlib.sha256(
                    f"{self.call} {file['file']}".encode()
                ).hexdigest()[:32]
                bookmark = {"file_id": file_id, "offset": 0, "lines": 0}
            if (
                not self._is_live(file)
                or bookmark.get("file") != file["file"]
                or file["size"] > bookmark["offset"]
            ):
                metadata = {name: file[name] for name in ("file", "size", "modified")}
                end_fingerprint = self._mark_of(file["file"], file["size"])
                positions.append(
                    {
                        **bookmark,
                        **metadata,
                        "is_live": self._is_live(file),
                        "end_mark": end_fingerprint,
                        "unpack": decompress,
                    }
                )
        changed_names = {file["file"] for file in changed}
        orphaned = (
            row
            for row in unmatched
            if self._is_live(row) or row["file"] in changed_names
        )
        positions += [
            {**row, "file": f"{row['file']}~{row['file_id']}", "size": 0}
            for row in orphaned
        ]
        return pa.Table.from_pylist(positions, FILE_POSITION_SCHEMA)

    def read_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the lines that start in each block. A row with a null `mark` defers its file to a later call."""
        for block in (row for batch in batches for row in batch.to_pylist()):
            try:
                with self.filesystem.open_input_file(
                    f"{self.root}/{block['file']}"
                ) as file:
                    if _compute_fingerprint(file, block["size"]) != (
                        block["end_mark"] or ""
                    ):
                        raise FileNotFoundError(block["file"])
                    if block["unpack"]:
                        for block_index, lines in enumerate(
                            self._unpacked_lines(file, block)
                        ):
                            yield _rows(
                                block["file_id"],
                                block_index,
                                lines,
                                block["size"],
                                block["end_mark"],
                            )
                    else:
                        lines, offset = self._lines_in(file, block)
                        yield _rows(
                            block["file_id"],
                            block["block"],
                            lines,
                            offset,
                            _compute_fingerprint(file, offset),
                        )
            except (FileNotFoundError, EOFError):
                yield _rows(block["file_id"], -1, [None], None, None)

    def _unpacked_lines(
        self, file: pa.NativeFile, block: dict
    ) -> Iterator[list[str | None]]:
        """Yield the decompressed lines after the bookmark, block by block. An empty final block yields `[None]`."""
        bytes_to_skip = block["offset"]
        buffer = bytearray()
        for chunk in _decompress_chunks(file, block["file"], self.block_bytes):
            search_start = len(buffer)
            buffer += chunk[bytes_to_skip:]
            bytes_to_skip = max(bytes_to_skip - len(chunk), 0)
            if end := buffer.rfind(b"\n", search_start) + 1:
                yield _split_lines(buffer[:end])
                del buffer[:end]
        yield _split_lines(buffer) or [None]

    def _lines_in(self, file: pa.NativeFile, block: dict) -> tuple[list[str], int]:
        """Return the lines that start in a block and the offset after the last one.

        The byte before the block is also read to check whether the block starts on a line boundary.
        """
        size = block["size"]
        is_first = block["block"] == block["offset"]
        start = block["block"] - (not is_first)
        stop = min(block["block"] + self.block_bytes, size)
        buffer = bytearray(file.read_at(stop - start, start))
        line_start = 0 if is_first else buffer.find(b"\n", 0, -1) + 1
        if not (is_first or line_start):
            return [], start
        search_start = len(buffer) - 1
        while (
            not (end := buffer.find(b"\n", search_start) + 1)
            and start + len(buffer) < size
        ):
            search_start = len(buffer)
            if not (
                chunk := file.read_at(
                    min(READ_AHEAD_BYTES, size - start - search_start),
                    start + search_start,
                )
            ):
                raise FileNotFoundError(block["file"])
            buffer += chunk
        end = end or (buffer.rfind(b"\n") + 1 if block["is_live"] else len(buffer))
        return _split_lines(buffer[line_start:end]), start + end

    def _is_live(self, row: dict) -> bool:
        return row["file"].rpartition("/")[2] == self.live_name

    def _claim(self, file: dict, unmatched: list[dict]) -> dict | None:
        """Pop the first bookmark in `unmatched` whose fingerprint matches the file, or return `None`."""
        return next(
            (
                unmatched.pop(i)
                for i, bookmark in enumerate(unmatched)
                if self._bears(file, bookmark)
            ),
            None,
        )

    def _claim_unpacked(self, file: dict, unmatched: list[dict]) -> dict | None:
        """Like `_claim`, but match against the decompressed contents. All bookmarks are checked in a single pass."""
        if not unmatched:
            return None
        try:
            with self.filesystem.open_input_file(
                f"{self.root}/{file['file']}"
            ) as compressed:
                chunks = _decompress_chunks(compressed, file["file"], self.block_bytes)
                fingerprints = _compute_stream_fingerprints(
                    chunks, {row["offset"] for row in unmatched}
                )
        except (FileNotFoundError, EOFError):
            return None
        match_indices = (
            i
            for i, row in enumerate(unmatched)
            if fingerprints.get(row["offset"]) == row["mark"]
        )
        return next(map(unmatched.pop, match_indices), None)

    def _bears(self, file: dict, bookmark: dict) -> bool:
        is_candidate = bookmark["is_live"] or not self._is_live(file)
        return (
            is_candidate
            and self._mark_of(file["file"], bookmark["offset"]) == bookmark["mark"]
        )

    def _mark_of(self, name: str, offset: int) -> str | None:
        try:
            with self.filesystem.open_input_file(f"{self.root}/{name}") as file:
                return _compute_fingerprint(file, offset)
        except FileNotFoundError:
            return None


def _compute_fingerprint(file: pa.NativeFile, offset: int) -> str | None:
    if file.size() < offset:
        return None
    length = min(offset, FINGERPRINT_BYTES)
    return _checksum(file.read_at(length, 0), file.read_at(length, offset - length))


def _compute_stream_fingerprints(
    chunks: Iterable[bytes], offsets: set[int]
) -> dict[int, str]:
    """Return the fingerprint at each offset within the stream. Reading stops once the largest offset is reached."""
    fingerprints = {}
    head = b""
    tail = b""
    bytes_read = 0
    for chunk in chunks:
        head = (head + chunk[:FINGERPRINT_BYTES])[:FINGERPRINT_BYTES]
        tail = tail[-FINGERPRINT_BYTES:] + chunk
        bytes_read += len(chunk)
        for offset in offsets - fingerprints.keys():
            if offset <= bytes_read:
                length = min(offset, FINGERPRINT_BYTES)
                end = len(tail) - (bytes_read - offset)
                fingerprints[offset] = _checksum(
                    head[:length], tail[end - length : end]
                )
        if len(fingerprints) == len(offsets):
            break
    return fingerprints


def _checksum(first_bytes: bytes, last_bytes: bytes) -> str:
    return hashlib.sha256(first_bytes + last_bytes).hexdigest()[:32]


def _decompress_chunks(
    file: pa.NativeFile, name: str, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield decompressed chunks. Raises `EOFError` if the file is truncated and `OSError` if it is corrupt."""
    file.seek(0)
    try:
        with pa.CompressedInputStream(file, pa.Codec.detect(name).name) as stream:
            while chunk := stream.read(chunk_bytes):
                yield chunk
    except OSError as error:
        raise (EOFError if "Truncated" in str(error) else OSError)(
            f"cannot unpack {name}: {error}"
        ) from error


def _split_lines(data: bytearray) -> list[str]:
    return data.decode(errors="replace").removesuffix("\n").split("\n") if data else []


def _rows(
    file_id: str,
    block: int,
    lines: list[str | None],
    offset: int | None,
    mark: str | None,
) -> pa.RecordBatch:
    block_metadata = {
        "file_id": file_id,
        "block": block,
        "offset": offset,
        "mark": mark,
    }
    columns = {name: [value] * len(lines) for name, value in block_metadata.items()}
    return pa.RecordBatch.from_pydict(
        {**columns, "index": range(len(lines)), "line": lines}, LINE_SCHEMA
    )
