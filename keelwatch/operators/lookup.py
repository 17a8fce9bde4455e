"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a dimension table whose join keys are unique and non-null.

    No broadcast hint is used, because every dimension grows with the fleet. Spark broadcasts the
    dimension if it is below the size threshold. Otherwise it shuffles, and adaptive query execution
    (AQE) splits the skewed partitions.

    AQE only does so when both sides come directly from a shuffle, which is not the case for a
    dimension that was just grouped by the join key. A null-safe comparison hashes differently from
    the plain key, so it forces a shuffle on each side, and adds no cost to a broadcast join.
    """
    aliases = {
        name: f"_lookup_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(dimension_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
