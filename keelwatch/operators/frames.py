"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# This many narrow rows use tens of megabytes in a sort or hash table.
_ROWS_PER_TASK = 300_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_cols = [
        F.lit(None).cast(sql_type).alias(name) for name, sql_type in columns.items()
    ]
    return spark.range(0).select(null_cols).limit(0)


def labels(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create one row per label. Union it in before aggregating to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the number of partitions with the estimated `row_count`.

    Spark sizes partitions by compressed bytes, which is a poor estimate of memory use for narrow
    rows. Inputs that are small relative to the available cores still use Spark's own sizing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(row_count / (cores * _ROWS_PER_TASK))
    if task_waves <= 1:
        return df.repartition(*keys)
    # With fewer partitions than the session default, a join on these keys would shuffle again.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(task_waves * cores, shuffle_partitions), *keys)


def select_without_pushdown(df: DataFrame, *expressions: str) -> DataFrame:
    """Like `selectExpr`, but block predicate pushdown so later filters reuse the computed columns.

    Pushing a filter through a projection inlines the projected expressions into it. If they parse
    JSON, every predicate would parse the record again. Spark does not push filters through a
    projection with a non-deterministic column, so this adds one, with an always-true filter to stop
    it from being optimized away. Unused columns are still pruned.
    """
    projected_df = df.selectExpr(*expressions, "spark_partition_id() AS _task")
    return projected_df.where("_task >= 0").drop("_task")
