"""Validate records against a table's declared constraints and report each violation.

Rejection reasons have the form `column:rule`. The rules are `not_null`, `out_of_range` (a number
overflows its stored type), `not_listed` (a value is not in an enumeration) and `unknown_parent`
(a foreign key has no match).
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.lookup import join_dimension
from keelwatch.schema.tables import ForeignKey, Table

UNKNOWN_PARENT = "unknown_parent"
KNOWN_FROM = "known_from"
LANE = "lane"

TableReader = Callable[[Table], DataFrame]
ShuffleFn = Callable[[DataFrame], DataFrame]


class RecordsRejected(ValueError):
    """Raised when strict validation finds records that violate a constraint."""


def add_validation_columns(
    records: DataFrame,
    table: Table,
    read_table: TableReader | None = None,
    shuffle_fn: ShuffleFn = lambda df: df,
) -> DataFrame:
    """Add an `is_valid` flag and, for invalid records, an array of rejection `reasons`.

    Foreign keys are checked only if `read_table` is provided to load the parent tables. A parent
    row with `KNOWN_FROM` only matches records fetched at or after that time. If a parent table has
    a `LANE` column, it is added to the join key, leaving the records partitioned by both columns.
    `shuffle_fn` can repartition the records before that join.
    """
    rules = build_row_rules(records, table)
    foreign_keys = table.foreign_keys if read_table else ()
    for fk in foreign_keys:
        records = _join_parent(records, read_table(fk.parent), fk, shuffle_fn)
        needs_parent = f"{fk.column} IS NOT NULL" if fk.optional else "true"
        rules[f"{fk.column}:{UNKNOWN_PARENT}"] = (
            f"{needs_parent} AND {_parent_flag_name(fk)} IS NOT TRUE"
        )

    is_invalid = (
        " OR ".join(f"({condition})" for condition in rules.values()) or "false"
    )
    reason_args = "".join(
        f", IF({condition}, '{reason}', NULL)" for reason, condition in rules.items()
    )
    return records.selectExpr(
        "*",
        f"({is_invalid}) IS NOT TRUE AS is_valid",
        f"IF({is_invalid}, split(concat_ws(' '{reason_args}), ' '), NULL) AS reasons",
    ).drop(*map(_parent_flag_name, foreign_keys))


def build_row_rules(records: DataFrame, table: Table) -> dict[str, str]:
    """Map each row-level rejection reason to the SQL condition that detects the violation."""
    rules = {f"{name}:not_null": f"{name} IS NULL" for name in table.required}
    for name, input_type in records.dtypes:
        stored_type = table.columns.get(name, input_type)
        if stored_type != input_type and (
            condition := _out_of_range_condition(name, stored_type)
        ):
            rules[f"{name}:out_of_range"] = condition
    for name, values in table.allowed.items():
        rules[f"{name}:not_listed"] = f"{name} NOT IN ({', '.join(map(repr, values))})"
    return rules


def get_valid_records(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the records that `add_validation_columns` marked valid, cast to the table schema."""
    return conform_to_schema(
        validated_df.where("is_valid").drop("is_valid", "reasons"), table
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the records that `add_validation_columns` marked invalid, with all their reasons."""
    return validated_df.where("NOT is_valid").drop("is_valid")


def accepted(records: DataFrame, table: Table, read_table: TableReader) -> DataFrame:
    """Validate records and return the valid ones, silently dropping the rest."""
    return get_valid_records(add_validation_columns(records, table, read_table), table)


def split(
    records: DataFrame, table: Table, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid, rejected) by the row rules. If `strict`, raise on any rejection."""
    validated_df = add_validation_columns(records, table)
    if strict and not rejected(validated_df).isEmpty():
        raise RecordsRejected(f"some {table.name} records break a constraint")
    return get_valid_records(validated_df, table), rejected(validated_df)


def conform_to_schema(records: DataFrame, table: Table) -> DataFrame:
    """Cast valid records to the table schema, filling missing columns with their default or null."""
    input_cols = records.columns
    missing = {
        name: F.lit(table.defaults.get(name))
        for name in table.columns
        if name not in input_cols
    }
    return (records.withColumns(missing) if missing else records).selectExpr(
        *[
            f"try_cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        ],
        *[name for name in input_cols if name not in table.columns],
    )


def _join_parent(
    records: DataFrame, parent_df: DataFrame, fk: ForeignKey, shuffle_fn: ShuffleFn
) -> DataFrame:
    extra_cols = [name for name in (LANE, KNOWN_FROM) if name in parent_df.columns]
    parent_df = parent_df.selectExpr(
        fk.column, *extra_cols, f"true AS {_parent_flag_name(fk)}"
    )
    if LANE in extra_cols:
        joined_df = shuffle_fn(records).join(parent_df, [fk.column, LANE], "left")
    else:
        joined_df = join_dimension(records, parent_df, fk.column)
    if KNOWN_FROM not in extra_cols:
        return joined_df
    is_known_at_fetch = F.col(KNOWN_FROM) <= F.col("fetched_at")
    return joined_df.withColumn(_parent_flag_name(fk), is_known_at_fetch).drop(
        KNOWN_FROM
    )


def _parent_flag_name(fk: ForeignKey) -> str:
    return f"_has_{fk.parent.name}"


def _out_of_range_condition(column: str, sql_type: str) -> str | None:
    if sql_type == "int":
        return f"{column} < {-(2**31)} OR {column} >= {2**31}"
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type):
        precision, scale = map(int, decimal_match.groups())
        return f"abs({column}) >= {10 ** (precision - scale)}"
    return None
