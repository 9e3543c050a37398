"""Tests for tailing log files as they grow and rotate. All log lines are synthetic."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from flowlens.plans.logs.following import LogFollower
from flowlens.plans.logs.jobs import follow_server_logs, read_server_log, search_log
from flowlens.sources import tails
from flowlens.sources.tails import FILE_POSITION_SCHEMA, LogFileReader
from flowlens.storage.tables import UpsertTable
from tests.support import collect_tuples


def header(level: str, message: str) -> str:
    return f"2023-06-30 10:00:00,000 {level} [app] (main) {message}\n"


@pytest.fixture
def server(tmp_path):
    folder = tmp_path / "the logs" / "a+é"
    folder.mkdir(parents=True)
    return folder


def append(server_folder, content: str | bytes) -> None:
    with open(server_folder / "server.log", "ab") as file:
        file.write(content.encode() if isinstance(content, str) else content)


def test_incremental_read_matches_full_read_after_partial_writes_and_rotation(
    spark, store, server, monkeypatch
):
    monkeypatch.setattr(tails, "BLOCK_BYTES", 70)
    trace = (
        header("ERROR", "task 7 failed")
        + "x.BadException: é\n"
        + "\tat frame\n" * 20
        + "\n"
    )
    log_bytes = f"\tat an earlier frame\n{header('INFO', 'one')}{trace}{header('WARN', 'two')}no line end".encode()
    log_root = str(server.parent)
    for start, stop in pairwise(
        [0, log_bytes.index("é".encode()) + 1, log_bytes.index(b"at frame") + 50]
    ):
        append(server, log_bytes[start:stop])
        read_server_log(spark, "", store.folder, log_root, follow=True)
    append(server, log_bytes[stop:])
    (server / "server.log").rename(server / "server.log.2023-06-30")
    append(server, log_bytes + b"\n")
    matches_df = search_log(spark, "", log_folder=log_root, followed_in=store.folder)
    assert (
        collect_tuples(matches_df)
        == collect_tuples(search_log(spark, "", log_folder=log_root))
        != []
    )
    incremental_df = read_server_log(spark, "", store.folder, log_root, follow=True)
    assert collect_tuples(incremental_df) == collect_tuples(
        read_server_log(spark, "", log_folder=log_root)
    )


def test_skips_processed_bytes_and_recovers_from_failure_without_duplicates(
    spark, store, server, monkeypatch
):
    def ingest_and_collect() -> list[tuple]:
        return collect_tuples(
            follow_server_logs(spark, str(server.parent), store.folder),
            "file",
            "position",
            "message",
        )

    def fail_on_bookmark_upsert(
        table: UpsertTable, *args: object, **kwargs: object
    ) -> UpsertTable:
        if table.path.endswith("_files"):
            raise RuntimeError("stopped for the test")
        return original_upsert(table, *args, **kwargs)

    original_upsert = UpsertTable.upsert
    info_lines = header("INFO", "chatter") * 50
    append(
        server,
        info_lines + header("WARN", "as written") + info_lines + header("ERROR", "cut"),
    )
    assert ingest_and_collect() == [
        ("a+é/server.log", 50, "as written"),
        ("a+é/server.log", 101, "cut"),
    ]

    (server / "server.log").write_text(
        (server / "server.log").read_text().replace("as written", "as changed")
    )
    append(server, "\tat frame\n" + header("INFO", "unwanted"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(UpsertTable, "upsert", fail_on_bookmark_upsert)
        ingest_and_collect()
    (server / "server.log").rename(server / "server.log.1")
    assert ingest_and_collect() == [
        ("a+é/server.log.1", 50, "as written"),
        ("a+é/server.log.1", 101, "cut\n\tat frame"),
    ]
    with pytest.raises(ValueError, match="other levels"):
        follow_server_logs(spark, str(server.parent), store.folder, ["INFO"])


def compress(path, new_name: str) -> bytes:
    """Compress and rename a file, inferring the codec from `new_name`, and return the compressed bytes."""
    data = path.read_bytes()
    with pa.CompressedOutputStream(str(path), pa.Codec.detect(new_name).name) as stream:
        stream.write(data)
    return path.replace(path.with_name(new_name)).read_bytes()


def test_compression_on_rotation_does_not_lose_or_duplicate_records(
    spark, store, server, monkeypatch
):
    monkeypatch.setattr(tails, "BLOCK_BYTES", 70)
    follower = LogFollower(store, "all", str(server.parent))
    append(server, header("INFO", "oldest"))
    compress(server / "server.log", "server.log.2.gz")
    (server / "server.log.1").write_text(header("INFO", "older"))
    append(server, header("INFO", "chatter") * 40 + header("ERROR", "cut") + "\tat fr")
    follower.catch_up()

    append(server, "ame\n" + header("WARN", "unseen") * 3 + "no line end")
    (server / "server.log.2.gz").rename(server / "server.log.3.gz")
    compress(server / "server.log.1", "server.log.2.gz")
    compress(server / "server.log", "server.log.1.gz")
    append(server, header("INFO", "newest"))
    expected_df = read_server_log(spark, "", log_folder=str(server.parent))
    assert collect_tuples(
        follower.catch_up().read(), *expected_df.columns
    ) == collect_tuples(expected_df)
    file_sizes = sorted(
        (f"a+é/{path.name}", path.stat().st_size) for path in server.iterdir()
    )
    assert collect_tuples(follower.bookmarks.read(), "file", "offset") == file_sizes


def test_streaming_query_starts_from_empty_folder(store, server):
    follower = LogFollower(store, "live", str(server.parent)).catch_up()
    assert collect_tuples(follower.read()) == []
    append(server, header("INFO", "hello"))
    query = follower.start("1 hour")
    try:
        while not query.recentProgress:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_tuples(follower.read(), "message") == [("hello",)]


def resolve_file_positions(
    server_folder, bookmarks: list[dict], block_bytes: int = 100
) -> tuple[LogFileReader, list[dict]]:
    reader = LogFileReader(
        LocalFileSystem(),
        str(server_folder),
        "server.log",
        block_bytes,
        call=str(len(bookmarks)),
    )
    # These files are written within a millisecond, so use inode numbers in place of modification times.
    stats = {path.name: path.stat() for path in server_folder.iterdir()}
    listing = [
        {"file": name, "size": stat.st_size, "modified": stat.st_ino}
        for name, stat in stats.items()
    ]
    return (
        reader,
        reader.place(
            pa.Table.from_pylist(listing + bookmarks, FILE_POSITION_SCHEMA)
        ).to_pylist(),
    )


def read_file_lines(reader: LogFileReader, file: dict) -> list[str | None]:
    offsets = (
        [file["offset"]]
        if file["unpack"]
        else range(file["offset"], file["size"], reader.block_bytes)
    )
    blocks = [{**file, "block": offset} for offset in offsets]
    return pa.Table.from_batches(
        reader.read_blocks([pa.RecordBatch.from_pylist(blocks)])
    )["line"].to_pylist()


def test_reads_each_complete_line_once_for_any_block_size(server):
    rng = random.Random(0)
    for block_bytes in (1, 2, 3, 7, 50):
        lines = ["é" * rng.choice([0, 0, 1, 2, 30]) for _ in range(40)]
        (server / "server.log").write_text("\n".join([*lines, "unfinished"]))
        reader, (file,) = resolve_file_positions(server, [], block_bytes)
        assert read_file_lines(reader, file) == lines
    (server / "server.log").write_text("another file\n" * 500)
    assert set(read_file_lines(reader, file)) == {None}


@pytest.mark.parametrize("suffix", tails.COMPRESSED_SUFFIXES)
@pytest.mark.parametrize(
    ("n_read", "block_bytes"), [(1, 1), (3, 7), (150, 50), (150, 10**6), (200, 1000)]
)
def test_compressed_file_resumes_from_uncompressed_bookmark(
    server, suffix, n_read, block_bytes
):
    lines = [
        f"{number} {'é' * (number % 20)}" if number % 7 else "" for number in range(200)
    ]
    append(server, "".join(f"{line}\n" for line in lines[:n_read]))
    _, (uncompressed,) = resolve_file_positions(server, [])
    append(server, "".join(f"{line}\n" for line in lines[n_read:]))
    compress(server / "server.log", f"server.log.1{suffix}")
    bookmark = {
        **uncompressed,
        "offset": uncompressed["size"],
        "mark": uncompressed["end_mark"],
        "size": None,
    }
    reader, (compressed,) = resolve_file_positions(server, [bookmark], block_bytes)
    assert compressed["file_id"] == uncompressed["file_id"]
    assert read_file_lines(reader, compressed) == [*lines[n_read:], None]


@pytest.mark.parametrize("suffix", tails.COMPRESSED_SUFFIXES)
def test_defers_partially_compressed_file_and_reports_corrupt_file(server, suffix):
    def read_last_mark() -> str | None:
        reader, (file,) = resolve_file_positions(server, [])
        *_, last_batch = reader.read_blocks(
            [pa.RecordBatch.from_pylist([{**file, "block": 0}])]
        )
        return last_batch["mark"][0].as_py()

    compressed_path = server / f"server.log.1{suffix}"
    append(server, "".join(f"line {number}\n" for number in range(5000)))
    data = compress(server / "server.log", compressed_path.name)
    assert read_last_mark() is not None
    compressed_path.write_bytes(data[: len(data) // 2])
    assert read_last_mark() is None
    # Simulate a corrupt file.
    compressed_path.write_bytes(b"not compressed at all" + data)
    with pytest.raises(OSError, match=compressed_path.name):
        read_last_mark()
    (server / "server.log.1").write_text("its plain twin\n")
    assert [file["file"] for file in resolve_file_positions(server, [])[1]] == [
        "server.log.1"
    ]


def test_bookmarks_track_numbered_rotations_and_release_deleted_file_names(server):
    for name in ("server.log", "server.log.1", "server.log.2"):
        (server / name).write_text(f"once {name}\n")
    _, files = resolve_file_positions(server, [])
    bookmarks = [
        {
            **file,
            "file_id": file["file"],
            "offset": file["size"],
            "mark": file["end_mark"],
        }
        for file in files
    ]
    (server / "server.log.1").replace(server / "server.log.2")
    (server / "server.log").replace(server / "server.log.1")
    _, updated_bookmarks = resolve_file_positions(
        server, [{**bookmark, "size": None} for bookmark in bookmarks]
    )
    assert {
        bookmark["file_id"]: bookmark["file"] for bookmark in updated_bookmarks
    } == {
        "server.log": "server.log.1",
        "server.log.1": "server.log.2",
        "server.log.2": "server.log.2~server.log.2",
    }
