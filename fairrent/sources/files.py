"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark reads."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location's fully qualified URI, so it resolves the same way on every machine."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_names(
    spark: SparkSession, folder: str, folders_only: bool = False
) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    entries = (e for e in fs.listStatus(path) if not folders_only or e.isDirectory())
    return [entry.getPath().getName() for entry in entries]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
    fs, path = _resolve(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    if not fs.rename(_resolve(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, location, text.encode())


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, f"{folder}/{name}")
