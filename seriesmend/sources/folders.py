"""Output folders that appear whole or not at all, and may take an old one's place."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _rename(files, source, target) -> None:
    # Renaming to a folder that exists would put the source inside it.
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(f"cannot rename {source} to {target}")


@contextmanager
def whole_folder(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Give a new folder beside ``path`` to write to; when the block ends, it becomes ``path``.

    If the block fails, the new folder is removed, and ``path`` is as before. A process
    that is stopped leaves the new folder, hidden by a leading dot, which no later run
    reads. With ``replace``, a folder that stands at ``path`` is kept
    as ``<path>-replaced-<id>``; without it, one is refused before anything is written.
    """
    run = uuid.uuid4().hex
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path.rstrip("/"))
    written = hadoop_path(target.getParent(), f".{target.getName()}-{run}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) and not replace:
        raise FileExistsError(f"{path} already exists")
    try:
        yield written.toString()
    except BaseException:
        files.delete(written, True)
        raise
    if replace and files.exists(target):
        _rename(files, target, hadoop_path(f"{target}-replaced-{run}"))
    _rename(files, written, target)
