"""Helpers for accessing the cluster's shared file system and materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class StoredFile(NamedTuple):
    """File metadata from a folder listing. ``modified`` is the modification time in epoch milliseconds, if known."""

    name: str
    path: str
    size: int
    modified: int | None = None


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents. Does nothing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create folder {path}")


def list_files(spark: SparkSession, folder: str) -> list[StoredFile]:
    """List the files directly inside ``folder``, sorted by name."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"no folder at {folder}")
    return sorted(
        StoredFile(
            (path := status.getPath()).getName(),
            path.toString(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in _list_entries(spark, folder)
        if status.isFile()
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName()
        for status in _list_entries(spark, folder)
        if status.isDirectory()
    )


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of an arbitrary file directly inside ``folder``, or None if there are no files."""
    return next(
        (
            status.getPath().toString()
            for status in _list_entries(spark, folder)
            if status.isFile()
        ),
        None,
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    hadoop = spark._jvm.org.apache.hadoop.fs
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(text.encode())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesflow-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the checkpoint folder. It is deleted when the application exits."""
    folder = _make_new_folder(spark, label)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the actual size
    of the result instead of an estimate.
    """
    return _write_and_read(frame, make_scratch_folder(frame.sparkSession, "step"))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the context exits. Intended for long-running jobs."""
    folder = _make_new_folder(frame.sparkSession, "step")
    try:
        yield _write_and_read(frame, folder)
    finally:
        fs, hadoop_path = resolve_hadoop_path(frame.sparkSession, folder)
        fs.delete(hadoop_path, True)


def _list_entries(spark: SparkSession, folder: str):
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def _make_new_folder(spark: SparkSession, label: str) -> str:
    folder = f"{get_checkpoint_folder(spark)}/salesflow-{label}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def _write_and_read(frame: DataFrame, empty_folder: str) -> DataFrame:
    frame.write.mode("append").parquet(empty_folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(empty_folder)
