"""Direct file system access from Python on the executors, for byte-range reads that Spark's readers do not support."""

from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowlens.storage.files import Folder

# Maps PyArrow S3 options to the equivalent Hadoop S3A settings.
S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


class DirectAccessError(OSError):
    """Raised when a path is accessible to Spark's readers but not to PyArrow."""


def direct_access(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an existing Spark-readable file or folder to a serializable PyArrow file system and a path within it.

    Mounts such as `viewfs://` are resolved through the session, and its S3 settings are forwarded. Fails fast with
    `DirectAccessError` if PyArrow still cannot access the path.
    """
    target_uri = Folder(spark, path).target_uri()
    parsed_uri = urlsplit(target_uri)
    try:
        if parsed_uri.scheme in ("s3", "s3a", "s3n"):
            options = get_s3_options(spark)
            filesystem = fs.S3FileSystem(
                **options.get(parsed_uri.netloc, options[None])
            )
            fs_path = parsed_uri.netloc + unquote(parsed_uri.path)
        else:
            filesystem, fs_path = fs.FileSystem.from_uri(target_uri)
        if filesystem.get_file_info(fs_path).type == fs.FileType.NotFound:
            raise FileNotFoundError(fs_path)
    except (OSError, pa.ArrowException) as error:
        raise DirectAccessError(f"PyArrow cannot open {path}: {error}") from error
    return filesystem, fs_path.rstrip("/")


def get_relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    """Return a Spark-listed file's path relative to `root`, with a leading slash, or empty for `root` itself."""
    path = F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
    root_path = unquote(urlsplit(Folder(spark, root).uri()).path).rstrip("/")
    return F.substring(
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))),
        len(root_path) + 1,
        2**30,
    )


def get_s3_options(spark: SparkSession) -> dict[str | None, dict[str, str]]:
    """Return PyArrow S3 options for each bucket with overrides in the session, with the defaults under `None`."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_options(prefix: str) -> dict[str, str]:
        return {
            option: value
            for option, setting in S3_SETTINGS.items()
            if (value := conf.get(prefix + setting))
        }

    buckets = {
        key.removesuffix(f".{setting}")
        for key in conf.getPropsWithPrefix("fs.s3a.bucket.")
        for setting in S3_SETTINGS.values()
        if key.endswith(f".{setting}")
    }
    defaults = read_options("fs.s3a.")
    return {None: defaults} | {
        bucket: defaults | read_options(f"fs.s3a.bucket.{bucket}.")
        for bucket in buckets
    }
