"""Utilities for folders and small files on the cluster's shared file system.

The library deletes only what the current process created. `reserve_folder` generates a unique path
and tracks it as owned, and `delete_owned_folder` ignores any path that is not owned.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from functools import cache

from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def join_path(root: str, *parts: str) -> str:
    """Join path parts with single slashes, whether or not the root has a trailing slash."""
    return "/".join([str(root).rstrip("/"), *parts])


def unique_token() -> str:
    """Generate a short random token that is safe to use in paths and catalog names."""
    return uuid.uuid4().hex[:12]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalized path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, root: str) -> bool:
    """Return whether `path` is `root` or one of its descendants."""
    return join_path(qualify_path(spark, path), "").startswith(
        join_path(qualify_path(spark, root), "")
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results: the cluster's `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='lakemover-')}"


def reserve_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Reserve a unique folder path under `parent`. The folder is created on first write."""
    path = qualify_path(spark, join_path(parent, f"{prefix}-{unique_token()}"))
    _owned_folders.add(path)
    return path


def ensure_owned_subfolder(spark: SparkSession, folder: str, name: str) -> str:
    """Get or create a subfolder of a folder from `reserve_folder`. It can be deleted independently."""
    _require_owned_folder(folder)
    path = join_path(folder, name)
    make_folder(spark, path)
    _owned_folders.add(path)
    return path


def reserve_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Reserve a unique folder path under the shared folder."""
    return reserve_folder(spark, get_shared_folder(spark), prefix)


def is_owned_folder(spark: SparkSession, path: str) -> bool:
    """Return whether this process created the folder."""
    return qualify_path(spark, path) in _owned_folders


def delete_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this process created it. Return whether it was deleted."""
    if not is_owned_folder(spark, path):
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    _owned_folders.discard(qualify_path(spark, path))
    return True


def delete_owned_files(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Delete the named files that this process wrote to a folder from `reserve_folder`."""
    _require_owned_folder(folder)
    for name in set(names).intersection(list_names(spark, folder)):
        file_system, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, name))
        file_system.delete(hadoop_path, False)


def publish_folder(spark: SparkSession, folder: str, path: str) -> None:
    """Rename a completed folder from `reserve_folder` to its final path, which must not already exist."""
    _require_owned_folder(folder)
    (file_system, staging_path), (_, target_path) = _resolve_hadoop_path(
        spark, folder
    ), _resolve_hadoop_path(spark, path)
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise FileExistsError(path)
    _owned_folders.discard(folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the size in bytes of a file or of all files under a folder, or None if the path does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else None
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's files and subfolders, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small UTF-8 text file to a folder using `write_bytes`."""
    write_bytes(spark, folder, name, text.encode("utf-8"))


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a small file by writing to a hidden path and renaming it, so readers never see a partial file."""
    file_system, staging_path = _resolve_hadoop_path(
        spark, join_path(folder, f"_{unique_token()}")
    )
    stream = file_system.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _, target_path = _resolve_hadoop_path(spark, join_path(folder, name))
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise FileExistsError(join_path(folder, name))


def _require_owned_folder(folder: str) -> None:
    if folder not in _owned_folders:
        raise ValueError(f"{folder} was not created by this process")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
