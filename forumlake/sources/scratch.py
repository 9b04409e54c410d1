"""Intermediate tables staged in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.sources.files import RootedFileSystem

ROW_ID = "_row_id"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_dir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/forumlake/{label}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path under the checkpoint directory.

    It is deleted when the enclosing ``short_lived_scratch`` ends, or otherwise on application exit.
    """
    scratch_fs = RootedFileSystem(
        spark, f"{get_checkpoint_dir(spark)}/forumlake/scratch"
    )
    dir_name = uuid4().hex
    if cleanup := _cleanup_stack.get():
        cleanup.callback(scratch_fs.remove, dir_name)
    else:
        scratch_fs.remove_at_exit(dir_name)
    return scratch_fs.url(f"{dir_name}/data")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new scratch path and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, supports column pruning
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def compute_and_stage(func: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Stage the result of ``func``, then immediately delete any intermediate tables it staged."""
    outer_context = copy_context()
    with short_lived_scratch():
        return outer_context.run(stage, func(*args))


def stage_with_ids(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` with a stable ``ROW_ID`` column that is unique even for exact duplicates."""
    return stage(rows.withColumn(ROW_ID, F.monotonically_increasing_id()))


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the tables staged within a ``with`` block or decorated job when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='forumlake-')}"
