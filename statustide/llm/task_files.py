"""Access shared storage from Spark tasks using PyArrow file systems."""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from statustide import files


def make_shared_directory(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified path, so tasks do not need the default file system."""
    files.make_directory(spark, path)
    return files.qualify_path(spark, path)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
