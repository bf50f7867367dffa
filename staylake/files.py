"""Helpers for small metadata files on any Hadoop-compatible file system. Not used for table data."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from staylake.jvm import get_hadoop_configuration, get_java_class


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(get_hadoop_configuration(spark)), path


def join(root: str, *segments: str) -> str:
    """Join path segments onto ``root``, which may be a path or a URI."""
    return "/".join([root.rstrip("/"), *(segment.strip("/") for segment in segments)])


def literal(location: str) -> str:
    """Escape glob characters in ``location`` so that Spark readers treat it as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    fs, path = hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def list_matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in ``folder`` that match the glob ``pattern``."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last path in ``folder``, in sort order, that matches the glob ``pattern``, or ``None``."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, path = hadoop_path(spark, join(literal(folder), pattern))
    return fs.globStatus(path) or []


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically. Never overwrites an existing file."""
    fs, path = hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    _, temp_path = hadoop_path(
        spark, join(path.getParent().toString(), f".{uuid.uuid4().hex}.draft")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def move(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a file or directory to ``new_location``, which must not already exist."""
    (fs, path), (_, new_path) = hadoop_path(spark, location), hadoop_path(
        spark, new_location
    )
    fs.mkdirs(new_path.getParent())
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise OSError(f"could not move {location} to {new_location}")


class RollingFileWriter:
    """Writes small numbered files to a directory, retaining only this writer's latest file.

    A stream therefore leaves a single file behind instead of one per batch. The new file is created
    before the previous one is deleted, and files from other runs are never modified or deleted.
    """

    _READ_ATTEMPTS = 5

    def __init__(self, spark: SparkSession, folder: str, suffix: str, digits: int):
        self._spark = spark
        self._folder = folder
        self._suffix = suffix
        self._digits = digits
        self.own_number: int | None = None

    def last_number(self) -> int | None:
        """Return the highest sequence number used by any writer, or ``None`` if there are no files."""
        latest_path = find_last_match(
            self._spark, self._folder, f"[0-9]*{self._suffix}"
        )
        return (
            int(latest_path.rpartition("/")[2].removesuffix(self._suffix))
            if latest_path
            else None
        )

    def last_text(self) -> str | None:
        """Read the highest-numbered file, retrying with its successor if it is replaced concurrently."""
        for attempts_left in reversed(range(self._READ_ATTEMPTS)):
            if (number := self.last_number()) is None:
                return None
            try:
                return read_text(self._spark, self._location(number))
            except Py4JJavaError:
                if not attempts_left or exists(self._spark, self._location(number)):
                    raise

    def add(self, number: int, text: str = "", replace_own: bool = True) -> None:
        """Create the file for sequence ``number`` and, by default, delete this writer's previous file."""
        create_text_file(self._spark, self._location(number), text)
        if replace_own and self.own_number not in (None, number):
            fs, previous_path = hadoop_path(
                self._spark, self._location(self.own_number)
            )
            fs.delete(previous_path, False)
        self.own_number = number

    def _location(self, number: int) -> str:
        return join(self._folder, f"{number:0{self._digits}d}{self._suffix}")
