"""Folders in storage that the whole cluster shares: steps of one run, and versions of written tables.

A step is a table that a job writes and reads back before it goes on. Every run gets new folders for
its steps, so two results of the same job can be read side by side. They are removed when the Spark
application ends, or earlier with `steps_removed`.

A written table keeps its versions side by side under one path. `publish` makes a finished version the
current one by adding a small pointer file, which appears as a whole, so readers always find a complete
version and results that still read an earlier one stay valid.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import workspace_dir

POINTERS = "_versions"
_steps_made: ContextVar[list[str] | None] = ContextVar("steps_made", default=None)


def _open(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as it expects it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, found = _open(spark, path)
    return files.exists(found)


def new_step_folder(spark: SparkSession, label: str) -> str:
    """A new folder in the workspace that only this run uses."""
    path = f"{workspace_dir(spark)}/steps/{label}-{uuid.uuid4().hex}"
    files, folder = _open(spark, path)
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    made = _steps_made.get()
    if made is not None:
        made.append(path)
    return path


def stored_step(rows: DataFrame, label: str) -> DataFrame:
    """`rows` written to a step folder and read back: what follows neither repeats the work nor
    depends on any executor's local files."""
    path = f"{new_step_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def steps_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the step folders of all jobs called inside the block when it ends.

    For applications that run for days. Write or collect the results inside the block.
    """
    made: list[str] = []
    before = _steps_made.set(made)
    try:
        yield
    finally:
        _steps_made.reset(before)
        for path in made:
            files, folder = _open(spark, path)
            files.delete(folder, True)


def new_version(path: str) -> str:
    """Where to write the next version of the table at `path`."""
    return f"{path.rstrip('/')}/version={uuid.uuid4().hex}"


def _pointers(spark: SparkSession, path: str) -> list[str]:
    files, folder = _open(spark, f"{path.rstrip('/')}/{POINTERS}")
    if not files.exists(folder):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    return sorted(name for name in names if name.endswith(".json") and name[0] not in "._")


def publish(spark: SparkSession, path: str, version: str, about: dict) -> None:
    """Make the complete `version` the current one of the table at `path`; `about` is kept with it."""
    text = json.dumps({"version": version.rpartition("/")[2], **about}).encode()
    folder = f"{path.rstrip('/')}/{POINTERS}"
    files, draft = _open(spark, f"{folder}/.{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(text)
    out.close()
    while True:
        taken = _pointers(spark, path)
        number = int(taken[-1].removesuffix(".json")) + 1 if taken else 1
        pointer = _open(spark, f"{folder}/{number:012d}.json")[1]
        if not files.exists(pointer) and files.rename(draft, pointer):
            return


def current_version(spark: SparkSession, path: str) -> tuple[str, dict] | None:
    """Folder of the current version and what was kept with it; None when nothing was published."""
    pointers = _pointers(spark, path)
    if not pointers:
        return None
    files, pointer = _open(spark, f"{path.rstrip('/')}/{POINTERS}/{pointers[-1]}")
    source = files.open(pointer)
    about = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    source.close()
    return f"{path.rstrip('/')}/{about.pop('version')}", about
