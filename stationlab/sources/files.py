"""Hadoop FileSystem helpers for directory listings, small text files and staged writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

SUCCESS_MARKER = "_SUCCESS"
HIDDEN_PREFIXES = ("_", ".")
# Make Spark write the _SUCCESS marker even on clusters that have disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> Iterator[str]:
    """Yield non-hidden entry names in descending order, or nothing if ``folder`` does not exist.

    Names are fetched lazily, so taking only a few is cheap even in a large directory.
    """
    # Unlike listStatus, globStatus returns sorted results on every file system.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, pattern = _resolve(spark, f"{escaped_dir}/{prefix}*")
    for entry in reversed(fs.globStatus(pattern) or []):
        if not (name := entry.getPath().getName()).startswith(HIDDEN_PREFIXES):
            yield name


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the data files in a directory recursively, without fetching their names."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount() - is_complete(spark, folder)


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes | None:
    """Read the first bytes of one data file at a file, directory or glob path; None if not found."""
    fs, pattern = _resolve(spark, path)
    entry = next(iter(fs.globStatus(pattern) or []), None)
    while entry is not None and entry.isDirectory():
        children = fs.listStatus(entry.getPath())
        entry = next(
            (
                e
                for e in children
                if not e.getPath().getName().startswith(HIDDEN_PREFIXES)
            ),
            None,
        )
    if entry is None:
        return None
    with closing(fs.open(entry.getPath())) as stream:
        return bytes(stream.readNBytes(count))


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of all data files, without reading content."""
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    return "{}:{}".format(*listing_df.agg(F.count("*"), bit_xor(file_hash)).first())


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid collisions with earlier attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class FolderTracker:
    """Generates unique directory paths and tracks them so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._paths = spark, set()

    def new(self, parent: str, prefix: str) -> str:
        """Generate and track a unique path under ``parent``."""
        self._paths.add(path := f"{parent}/{unique_name(prefix)}")
        return path

    def remove_all_but(self, retained_paths: Collection[str] = ()) -> None:
        """Delete all tracked directories except ``retained_paths``."""
        for path in self._paths.difference(retained_paths):
            fs, hadoop_path = _resolve(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden staging path under ``parent`` and delete only that directory on exit."""
    tracker = FolderTracker(spark)
    try:
        yield tracker.new(parent, "_draft")
    finally:
        tracker.remove_all_but()


def concatenate(
    spark: SparkSession, parts: Sequence[str], path: str, preface: str = ""
) -> None:
    """Write ``preface`` and then the contents of ``parts`` to a new file, using a small buffer."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as output_stream:
        output_stream.write(preface.encode())
        for part in parts:
            with closing(fs.open(_resolve(spark, part)[1])) as input_stream:
                input_stream.transferTo(output_stream)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to ``path``, overwriting any existing file."""
    fs, source = _resolve(spark, draft)
    _, target = _resolve(spark, path)
    if fs.exists(target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(source, target, options)
    elif not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"Could not create {path}.")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    staging_path = f"{path.rsplit('/', 1)[0]}/{unique_name('_draft')}"
    concatenate(spark, [], staging_path, text)
    publish(spark, staging_path, path)


def read_text_if_exists(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_atomic``, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
