"""Additive models over high-cardinality categorical features, such as vessels and routes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.lookup import join_dimension
from keelwatch.sources.scratch import materialize


def sigmoid(score: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-score))


def normalize_category(column: str) -> Column:
    """Trim and lowercase a string column, converting empty strings to null."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def add_effect_score(
    df: DataFrame, penalties: Mapping[str, float], *, binary: bool
) -> DataFrame:
    """Add `score`: an intercept plus one effect for each categorical column in `penalties`.

    The model is trained on rows with a non-null `target`, but all rows are scored. Columns are
    fitted sequentially, each with one ridge-penalised Newton step on the residuals of the previous
    ones. Rare categories shrink towards zero, and null or unseen ones get exactly zero. With
    `binary`, targets are 0 or 1 and the score is in log-odds. The effects stay in DataFrames and
    are never collected to the driver.
    """
    target, score = F.col("target"), F.col("score")
    if binary:
        positives = F.count_if(target == 1)
        intercept = F.log((positives + 1) / (F.count(target) - positives + 1))
        prediction = sigmoid(score)
        hessian = prediction * (1 - prediction)
    else:
        intercept = F.avg(target)
        prediction = score
        hessian = F.lit(1.0)

    for step, (column, penalty) in enumerate(penalties.items()):
        df = materialize(df, "scores")
        if step == 0:
            df = df.withColumn(
                "score", F.lit(df.agg(intercept).first()[0]).cast("double")
            )
        effects_df = (
            df.dropna(subset=["target", column])
            .groupBy(column)
            .agg(
                (F.sum(target - prediction) / (F.sum(hessian) + penalty)).alias(
                    "effect"
                )
            )
        )
        df = join_dimension(df, effects_df, column)
        df = df.withColumn("score", score + F.coalesce("effect", F.lit(0.0))).drop(
            "effect"
        )
    return df
