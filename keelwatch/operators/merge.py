"""Keyed merges: deduplicate a batch to one row per key, then upsert it or append the new keys.

Records are selected by arrival order with `min_by` and `max_by`, never by file order. Both use
partial aggregation before the shuffle, so even a heavily duplicated key shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.bloom import bloom_semi_join, bloom_anti_join
from keelwatch.schema.tables import FIRST_LINEAGE, Table

# Records unpacked from the same response share its seq and are distinguished by these columns.
RESPONSE_COLUMNS = ("page_no", "position")

# These depend on the run date, so changes to them alone do not mark a row as updated.
VOLATILE_COLUMNS = ("synced_at", "days_until_expiry")


@dataclass(frozen=True)
class MergePrecedence:
    """SQL conditions that order an incoming row (`new`) relative to the stored row (`old`).

    Attributes:
        is_later: When true, the incoming row supplies the columns taken from a key's last record.
        is_earlier: When true, it supplies the `Table.kept` columns, taken from the first record.
    """

    is_later: str
    is_earlier: str = "false"


def _build_precedence_condition(condition: str) -> str:
    """Compare by fetch time if either row came from a response, and by `condition` otherwise.

    This is needed because seq values are only comparable within one source.
    """
    tiebreaker = "new.fetched_at = old.fetched_at AND new.from_response"
    by_fetch_time = f"new.fetched_at > old.fetched_at OR {tiebreaker}"
    return f"IF(new.from_response OR old.from_response, {by_fetch_time}, {condition})"


# For scheduled runs: the later run wins, then the higher seq within a run. This is a total order,
# so a replay cannot overwrite newer data.
LATEST_FETCH_WINS = MergePrecedence(
    _build_precedence_condition("(new.fetched_at, new.seq) > (old.fetched_at, old.seq)")
)
# For streams, which deliver records in seq order.
HIGHEST_SEQ_WINS = MergePrecedence(_build_precedence_condition("new.seq > old.seq"))
# For a batch that is known to be newer than all stored rows.
BATCH_WINS = MergePrecedence("new.seq IS NOT NULL")


def build_replay_precedence(last_run: datetime) -> MergePrecedence:
    """Build the precedence for replaying deferred records.

    Records fetched at or after `last_run` rank later than the rest, with ties broken by seq.
    """

    def build_sort_key(prefix: str) -> str:
        in_last_run = f"{prefix}fetched_at >= TIMESTAMP '{last_run.isoformat()}'"
        return f"struct({in_last_run} AS in_last_run, {prefix}seq AS seq)"

    by_fetch_time = "new.first_fetched_at <= old.first_fetched_at"
    by_sort_key = f"{build_sort_key('new.first_')} < {build_sort_key('old.first_')}"
    return MergePrecedence(
        is_later=_build_precedence_condition(
            f"{build_sort_key('new.')} > {build_sort_key('old.')}"
        ),
        is_earlier=f"IF(new.first_seq IS NULL OR old.first_seq IS NULL, {by_fetch_time}, {by_sort_key})",
    )


def get_latest_records(
    records: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with `columns` from its latest record by seq, including nulls."""
    return records.groupBy(*key).agg(
        *[F.max_by(name, "seq").alias(name) for name in columns]
    )


def deduplicate_batch(
    records: DataFrame,
    table: Table,
    within: Sequence[str] = (),
    *,
    by_run: bool = False,
    whole_rows: bool = False,
) -> DataFrame:
    """Deduplicate conformed records to one stored row per key and `within` group.

    The result is equivalent to applying the records sequentially: the first record supplies the
    `table.kept` columns, or the whole row if the table is append-only, and the last supplies the
    rest. Feed records are ordered by seq or, with `by_run`, by fetch time and then seq. Output
    from a feed can be deduplicated again.

    With `whole_rows`, the first and last records are each selected once as a struct instead of once
    per column. This is cheaper when all columns are used, but prevents column pruning.
    """
    from_response = set(RESPONSE_COLUMNS) <= set(records.columns)
    first_prefix = "first_" if "first_seq" in records.columns else ""
    order_template = "struct({0}fetched_at, {0}seq)" if by_run else "{0}seq"
    last_order = (
        "struct(fetched_at, page_no, seq, position)"
        if from_response
        else order_template.format("")
    )
    first_order = last_order if from_response else order_template.format(first_prefix)
    non_key_cols = [name for name in table.stored_columns if name not in table.key]
    insert_only_cols = [
        name for name in non_key_cols if table.append_only or name in table.kept
    ]
    # Feed records have a unique seq. Response records do not, so their row id is a negative key hash.
    key_hash = f"xxhash64({', '.join(table.key)}) | {-(2**63)}L"
    column_exprs = {"from_response": str(from_response)}
    if from_response:
        column_exprs |= {table.row_id: key_hash, "first_seq": "CAST(NULL AS BIGINT)"}
    first_sources = {
        **{name: name for name in insert_only_cols},
        table.row_id: f"{first_prefix}seq",
        "first_seq": f"{first_prefix}seq",
        "first_fetched_at": f"{first_prefix}fetched_at",
    }
    agg_cols = [name for name in non_key_cols if name not in column_exprs]
    agg_specs = [
        (
            "min_by",
            first_order,
            {name: first_sources[name] for name in agg_cols if name in first_sources},
        ),
        (
            "max_by",
            last_order,
            {name: name for name in agg_cols if name not in first_sources},
        ),
    ]
    for agg_fn, order_by, sources in agg_specs:
        # Spark evaluates identical aggregate expressions only once.
        struct_fields = ", ".join(
            f"'{name}', {source}" for name, source in sources.items()
        )
        struct_agg = f"{agg_fn}(named_struct({struct_fields}), {order_by})"
        for name, source in sources.items():
            column_exprs[name] = (
                f"{struct_agg}.{name}"
                if whole_rows
                else f"{agg_fn}({source}, {order_by})"
            )
    aggregates = [F.expr(f"{column_exprs[name]} AS {name}") for name in non_key_cols]
    return records.groupBy(*within, *table.key).agg(*aggregates)


def get_new_rows(stored_df: DataFrame, batch_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows of a deduplicated batch whose key is not yet stored."""
    return batch_df.join(stored_df, list(table.key), "left_anti").select(
        batch_df.columns
    )


def exclude_changed_keys(
    stored_df: DataFrame, changed_df: DataFrame, table: Table
) -> DataFrame:
    """Return the stored rows whose key is not in `changed_df`, which should be small.

    A Bloom filter lets nearly all rows bypass the exact anti join.
    """
    changed_keys = changed_df.select(*table.key)
    false_positives = get_new_rows(
        changed_keys, bloom_semi_join(stored_df, changed_keys), table
    )
    return false_positives.unionByName(bloom_anti_join(stored_df, changed_keys))


def upsert(
    stored_df: DataFrame,
    batch_df: DataFrame,
    table: Table,
    precedence: MergePrecedence = LATEST_FETCH_WINS,
) -> DataFrame:
    """Upsert a deduplicated batch and return the merged table with an `outcome` for each row.

    New keys are `inserted`. Existing keys take the batch's values, including nulls, in all but the
    `table.kept` columns, and are `updated` if that changes the row or `confirmed` if not. Rows that
    are absent from the batch, or take precedence over it, are `untouched`. `must_write` flags rows
    that differ from the stored version in any column, including lineage columns.
    """
    is_new = "old.seq IS NULL"
    is_first = f"({is_new} OR {precedence.is_earlier})" if table.kept else is_new
    is_last = f"({is_new} OR {precedence.is_later})"

    def build_merge_expr(name: str) -> str:
        use_incoming = is_first if name in (*table.kept, *FIRST_LINEAGE) else is_last
        # A response that overrides a later fetch inherits its timestamp, or a replay would revert it.
        latest_fetched_at = (
            "greatest(new.fetched_at, IF(new.from_response, old.fetched_at, NULL))"
        )
        incoming_value = latest_fetched_at if name == "fetched_at" else f"new.{name}"
        return f"IF({use_incoming}, {incoming_value}, old.{name})"

    def build_unchanged_condition(names: Iterable[str]) -> str:
        return " AND ".join(f"old.{name} <=> {merge_exprs[name]}" for name in names)

    merge_exprs = {
        name: build_merge_expr(name)
        for name in table.stored_columns
        if name not in table.key
    }
    compared_cols = [
        name
        for name in merge_exprs
        if name in table.columns and name not in VOLATILE_COLUMNS
    ]
    outcome = f"""
        CASE WHEN {is_new} THEN 'inserted'
             WHEN {is_first} OR {is_last} THEN IF({build_unchanged_condition(compared_cols)}, 'confirmed', 'updated')
             ELSE 'untouched' END"""
    return (
        stored_df.alias("old")
        .join(batch_df.alias("new"), list(table.key), "full")
        .selectExpr(
            *[
                f"{merge_exprs.get(name, name)} AS {name}"
                for name in table.stored_columns
            ],
            f"{outcome} AS outcome",
            f"NOT ({build_unchanged_condition(merge_exprs)}) AS must_write",
        )
    )
