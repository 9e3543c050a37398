"""Read and write small metadata files on any file system that Spark can write to."""

import json
import uuid

from pyspark.sql import SparkSession

NON_HIDDEN_GLOB = "[^._]*"
VERSIONS_PER_FOLDER = 1000


class Folder:
    """A folder accessed through the session's Hadoop configuration, using the same credentials as Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme but without percent-encoding."""
        return self._fs.makeQualified(self._root).toString()

    def target_uri(self) -> str:
        """Return the folder's URI after resolving any mount points."""
        return self._fs.resolvePath(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the files that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or ())

    def subfolders(self) -> list[str]:
        """Return the sorted names of the non-hidden subfolders."""
        statuses = self._fs.globStatus(self._child(NON_HIDDEN_GLOB)) or ()
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def last(self, pattern: str = NON_HIDDEN_GLOB) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or `None` if nothing matches."""
        statuses = self._fs.globStatus(self._child(pattern)) or ()
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def hand_over(self, name: str, destination: "Folder", new_name: str) -> None:
        """Move a fully written subfolder into `destination`, so that readers there see only complete output."""
        if not self._fs.rename(self._child(name), destination._child(new_name)):
            raise OSError(f"could not move {self.path}/{name} to {destination.path}")

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"another job has written {self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder of `parent` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/flowlens-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


class VersionedDocument:
    """A JSON document stored as one file per version, numbered from 1. Assumes a single writer at a time.

    Later versions are grouped into subfolders of a thousand, so finding the latest lists only a small number of files
    no matter how long a stream has run. Older versions can safely be deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if the document has never been written."""
        for prefix in (
            *(f"{name}/" for name in reversed(self._folder.subfolders())),
            "",
        ):
            if latest_file := self._folder.last(f"{prefix}[0-9]*.json"):
                return int(latest_file.removesuffix(".json"))
        return 0

    def read(self, version: int | None = None) -> dict:
        """Read the given version, defaulting to the latest. Returns an empty dict if there are no versions."""
        version = self.latest_version() if version is None else version
        return (
            json.loads(self._folder.read_text(_get_version_path(version)))
            if version
            else {}
        )

    def write(self, version: int, content: dict) -> None:
        """Write a new version. Raises `FileExistsError` if another writer has already committed that version."""
        self._folder.write_new_text(
            _get_version_path(version), json.dumps(content, indent=1)
        )


def _get_version_path(version: int) -> str:
    folder_index = version // VERSIONS_PER_FOLDER
    return (
        f"{folder_index:07d}/{version:010d}.json"
        if folder_index
        else f"{version:010d}.json"
    )
