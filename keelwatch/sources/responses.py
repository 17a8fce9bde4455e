"""Parse raw response bodies and explode them into records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.ordered import SUM, Ordering, add_running_aggregates
from keelwatch.sources.payloads import SENTINEL, document_as, with_parsed_document

_REQUEST_COLUMNS = ("fetched_at", "feed", "vessel_id")
_PARSED_COLUMNS = ("body", "is_json", "is_list", "records")

# Spark parses numbers with an exponent or very many digits as doubles, losing precision. If a body
# may contain one, every number outside a string is quoted and tagged with the sentinel for parsing.
_INEXACT_NUMBER_PATTERN = r"\d(?:[eE]|[\d.]{37})"
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*:)"
)


def parse_bodies(responses_df: DataFrame) -> DataFrame:
    """Return one row per distinct response, with its `records` as JSON text and an `is_json` flag.

    An array yields one record per element, a non-empty object yields a single record, and any other
    body yields none. `body` is retained only when it is invalid JSON, so that it can be quarantined.
    """
    document = document_as("variant")
    elements = document_as("array<variant>")
    object_as_array = F.when(
        F.size(document_as("map<string,variant>")) > 0, F.array(document)
    )

    def serialize_record(record: Column) -> Column:
        json_text = F.to_json(record)
        unquoted = F.regexp_replace(json_text, f'"{SENTINEL}([^"]*)"', "$1")
        return F.when(F.col("_quoted"), unquoted).otherwise(json_text)

    records = F.transform(F.coalesce(elements, object_as_array), serialize_record)
    quoted = F.regexp_replace("body", _NEXT_NUMBER_PATTERN, f'$1"{SENTINEL}$2"')
    bodies_df = (
        responses_df.distinct()
        .withColumn("_quoted", F.col("body").rlike(_INEXACT_NUMBER_PATTERN))
        .withColumn("_text", F.when(F.col("_quoted"), quoted).otherwise(F.col("body")))
    )
    return (
        with_parsed_document(bodies_df, "_text")
        .withColumns(
            {
                "is_json": document.isNotNull(),
                "is_list": elements.isNotNull(),
                "records": F.coalesce(records, F.array()),
            }
        )
        .withColumn("body", F.when(~F.col("is_json"), F.col("body")))
        .drop("_quoted", "_text", "_document")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses to one row per record, with its `position` and `payload`."""
    envelope_cols = [name for name in parsed_df.columns if name not in _PARSED_COLUMNS]
    return parsed_df.select(
        *envelope_cols, F.posexplode("records").alias("position", "payload")
    )


def explode_numbered_records(parsed_df: DataFrame) -> DataFrame:
    """Explode records, number them in page order within each request, and list their field names.

    Offsets come from a running total of per-response counts, which avoids sorting the records.
    """
    counts_df = parsed_df.select(
        "seq", *_REQUEST_COLUMNS, "page_no", F.size("records").alias("size")
    )
    totals_df = add_running_aggregates(
        counts_df,
        Ordering(_REQUEST_COLUMNS, ["page_no", "seq"]),
        {"total": (SUM, F.col("size"))},
    )
    offsets_df = totals_df.select(
        "seq", (F.col("total") - F.col("size")).alias("records_before")
    )
    return explode_records(parsed_df.join(offsets_df, "seq")).select(
        "seq",
        "position",
        *_REQUEST_COLUMNS,
        "page_no",
        (F.col("records_before") + F.col("position") + 1).alias("record_no"),
        F.array_join(F.sort_array(F.json_object_keys("payload")), ",").alias(
            "field_names"
        ),
        "payload",
    )
