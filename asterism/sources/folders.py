"""Helpers for Hadoop file systems and the shared folder that holds working files."""

import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    In local mode, fall back to a temporary folder if none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="asterism-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a folder (false for a file, a glob or a missing path)."""
    file_system, path = _resolve_path(spark, location)
    return file_system.isDirectory(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it is not a folder."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.isDirectory(path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J round trip per path.
    statuses = file_system.listStatus(path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    names = (line.rpartition("/")[2] for line in listing.split("\n") if line)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    file_system, path = _resolve_path(spark, file)
    file_system.create(path, False).close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file."""
    file_system, path = _resolve_path(spark, file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file: str) -> str:
    """Read the contents of a small text file."""
    file_system, path = _resolve_path(spark, file)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    file_system, source_path = _resolve_path(spark, source)
    _, destination_path = _resolve_path(spark, destination)
    file_system.mkdirs(destination_path.getParent())
    if not file_system.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
