"""Scratch space for intermediate results, in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from keelwatch.sources.folders import WRITE_OPTIONS, Folder

Arguments = ParamSpec("Arguments")

# Folders created by `materialize` within the innermost `_cleanup_scope`.
_materialized_folders: ContextVar[list[Folder]] = ContextVar("made")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelwatch-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/keelwatch-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    Use this for results with multiple consumers. They are computed once, survive executor loss,
    and give Spark size statistics for choosing a join strategy.
    """
    scratch_folder = Folder(df.sparkSession, scratch_path(df.sparkSession, prefix))
    _materialized_folders.get([]).append(scratch_folder)
    return _write_and_read(df, scratch_folder.path)


@contextmanager
def cleanup_intermediates() -> Iterator[None]:
    """Delete everything a block materializes except the last DataFrame, which must be its result."""
    with _cleanup_scope() as (created, retained):
        yield
        retained += created[-1:]


def cleanup_unreferenced(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to delete everything it materializes except the tables its result scans.

    The result must not reference any of them only through a subquery, which goes undetected. If the
    job fails, all of them are deleted.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with _cleanup_scope() as (created, retained):
            result_df = job(*args, **kwargs)
            referenced_names = {file.split("/")[-2] for file in result_df.inputFiles()}
            retained += [
                folder for folder in created if folder.name in referenced_names
            ]
            return result_df

    return wrapper


@contextmanager
def materialize_temporarily(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a block, then delete its scratch folder.

    Unlike caching, this uses no executor storage and truncates the lineage of downstream plans.
    """
    scratch_folder = Folder(df.sparkSession, scratch_path(df.sparkSession, prefix))
    try:
        yield _write_and_read(df, scratch_folder.path)
    finally:
        scratch_folder.remove()


@contextmanager
def _cleanup_scope() -> Iterator[tuple[list[Folder], list[Folder]]]:
    """Yield the folders a block materializes and a list of those to retain; delete the rest on exit."""
    created: list[Folder] = []
    retained: list[Folder] = []
    outer_folders = _materialized_folders.get([])
    token = _materialized_folders.set(created)
    try:
        yield created, retained
    finally:
        _materialized_folders.reset(token)
        outer_folders += retained
        for folder in created:
            if folder not in retained:
                folder.remove()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
