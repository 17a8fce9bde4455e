"""Profile raw feed payloads to detect schema drift and measure data lost during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.frames import union_all
from keelwatch.schema import feeds
from keelwatch.schema.feeds import Feed, FieldType
from keelwatch.sources.landing import Landing
from keelwatch.sources.payloads import (
    document_as,
    json_type,
    presence_column_name,
    with_parsed_document,
)

_STRICTLY_PARSED_KINDS = (
    FieldType.ID,
    FieldType.NUMBER,
    FieldType.DATE,
    FieldType.TIME,
)


def spellings(landing: Landing) -> DataFrame:
    """Profile top-level payload fields by feed, field name and JSON type.

    Each row has the record count, the first and last fetch times, and whether the feed's schema
    recognises the field name.
    """
    records = union_all(
        landing.read(feed).selectExpr(
            f"'{feed.name}' AS feed", "seq", "fetched_at", "payload"
        )
        for feed in feeds.ALL_FEEDS
    )
    payload_fields = document_as("map<string,variant>")
    record_schema = F.map_entries(
        F.transform_values(payload_fields, lambda _, value: json_type(value))
    )
    seen_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    known_fields = [
        f"{feed.name}.{alias}"
        for feed in feeds.ALL_FEEDS
        for field in feed.fields
        for alias in field.spellings
    ]
    # Count distinct seqs with a bitmap, so up to 64 records with the same schema share one row.
    seq_bit = F.expr("shiftleft(1L, CAST(coalesce(seq, 0) & 63 AS INT))")
    # Most records share one of a few schemas, so aggregate by schema before exploding the fields.
    return (
        with_parsed_document(records, "payload")
        .select("feed", "seq", "fetched_at", record_schema.alias("shape"))
        .groupBy("feed", "fetched_at", "shape", F.shiftright("seq", 6))
        .agg(F.bit_or(seq_bit).alias("seqs"))
        .withColumns(
            {"first_seen": F.col("fetched_at"), "last_seen": F.col("fetched_at")}
        )
        .groupBy("feed", "shape")
        .agg(F.sum(F.bit_count("seqs")).alias("records"), *seen_range_aggs)
        .select("*", F.inline("shape").alias("field_name", "json_type"))
        .groupBy("feed", "field_name", "json_type")
        .agg(F.sum("records").alias("records"), *seen_range_aggs)
        .withColumn("known", F.concat_ws(".", "feed", "field_name").isin(known_fields))
    )


def values(landing: Landing) -> DataFrame:
    """Count malformed, missing, unusable and usable records per id, number, date and time field."""
    return union_all(_profile_feed_values(landing, feed) for feed in feeds.ALL_FEEDS)


def _profile_feed_values(landing: Landing, feed: Feed) -> DataFrame:
    fields = [field for field in feed.fields if field.kind in _STRICTLY_PARSED_KINDS]
    # Map each field to true if it is usable, false if it is not, and null if it is absent.
    validity_exprs = [
        f"IF({presence_column_name(f.name)}, {f.name} IS NOT NULL, NULL) AS {f.name}"
        for f in fields
    ]
    count_exprs = [
        f"""struct('{feed.name}' AS feed, '{f.name}' AS field_name, '{f.kind.value}' AS kind,
                   count_if(malformed) AS malformed,
                   count_if(NOT malformed AND {f.name} IS NULL) AS missing,
                   count_if(NOT {f.name}) AS unusable,
                   count_if({f.name}) AS usable)"""
        for f in fields
    ]
    return (
        landing.fields(feed)
        .selectExpr("seq", "malformed", *validity_exprs)
        .distinct()
        .selectExpr(f"array({', '.join(count_exprs)}) AS tallies")
        .selectExpr("inline(tallies)")
    )
