"""The landing zone: raw feeds stored as fetched and read with their declared schemas.

    <landing>/raw_vessels.parquet/fetch_day=2026-05-30/...

A feed may be a single file or a flat folder, but is best partitioned by the UTC date of
`fetched_at`, as `append_to_landing` does. A run can then prune the days it does not need without
listing or opening their files. This matters most for JSON, which has no statistics for data
skipping.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.concurrency import map_parallel
from keelwatch.operators.frames import union_all
from keelwatch.schema import feeds
from keelwatch.schema.feeds import Feed
from keelwatch.session import configure
from keelwatch.sources.folders import WRITE_OPTIONS, Folder
from keelwatch.sources.payloads import read_fields
from keelwatch.sources.scratch import materialize

TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_FETCH_DAY = "fetch_day"


@dataclass(frozen=True)
class Landing:
    """The input feeds of a run.

    `scan` returns a feed's raw rows. It receives an inclusive range of fetch days as a pruning
    hint, and may omit rows outside that range.
    """

    spark: SparkSession
    scan: Callable[[Feed, date, date], DataFrame]
    _parsed: dict[Feed, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _kept: dict[Feed, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Landing:
        """The feeds in a folder, each a file or folder named like `raw_vessels.parquet`.

        A feed's files are listed once, so all steps of a run see the same records.
        """

        @cache
        def get_feed_files(feed: Feed) -> _FeedFiles:
            return _FeedFiles(spark, folder, feed.name, file_format, feed.schema)

        return cls(
            configure(spark),
            lambda feed, *date_range: get_feed_files(feed).scan(*date_range),
        )

    @classmethod
    def of(cls, spark: SparkSession, feed_dfs: Mapping[Feed, DataFrame]) -> Landing:
        """Create a landing from existing DataFrames, such as the feeds of a micro-batch."""
        return cls(configure(spark), lambda feed, *date_range: feed_dfs[feed])

    def read(self, feed: Feed) -> DataFrame:
        """Return the raw rows of a feed."""
        return self.scan(feed, date.min, date.max)

    def fields(self, feed: Feed) -> DataFrame:
        """Return all records of a feed, with the payload parsed into typed columns."""
        if feed in self._kept:
            return self._kept[feed]
        if feed not in self._parsed:
            self._parsed[feed] = read_fields(self.read(feed), feed.fields)
        return self._parsed[feed]

    def parse_once(self, feed: Feed) -> None:
        """Materialize the parsed feed in scratch space, for jobs that read it more than once."""
        self._kept[feed] = materialize(self.fields(feed), feed.name)

    def where(
        self, condition: Column, first: date = date.min, last: date = date.max
    ) -> Landing:
        """Filter every feed by a condition on `seq` or `fetched_at`.

        `first` and `last` drive partition pruning, so the condition must not match any fetch day
        outside that range. Feeds already materialized by `parse_once` are not parsed again.
        """

        def scan(feed: Feed, start: date, end: date) -> DataFrame:
            return self.scan(feed, max(start, first), min(end, last)).where(condition)

        filtered = Landing(self.spark, scan)
        filtered._kept.update(
            {feed: df.where(condition) for feed, df in self._kept.items()}
        )
        return filtered

    def fetched_before(self, cutoff: datetime) -> Landing:
        """Filter to records from runs that started before `cutoff`."""
        last = _to_utc_date(cutoff - timedelta.resolution)
        return self.where(F.col("fetched_at") < cutoff, last=last)

    def fetched_since(self, cutoff: datetime) -> Landing:
        """Filter to records from runs that started at or after `cutoff`."""
        return self.where(F.col("fetched_at") >= cutoff, first=_to_utc_date(cutoff))


def has_responses(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> bool:
    """Return whether a landing folder contains a raw responses dataset."""
    return any(Folder(spark, folder).names(f"{feeds.RESPONSES_NAME}.{file_format}"))


def read_responses(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    first: date = date.min,
) -> DataFrame:
    """Read the raw response bodies in a folder, pruning any day partitions before `first`."""
    name = feeds.RESPONSES_NAME
    schema = feeds.RESPONSES_SCHEMA
    return _FeedFiles(configure(spark), folder, name, file_format, schema).scan(
        first, date.max
    )


def append_to_landing(
    df: DataFrame, name: str, folder: str, file_format: str = "parquet"
) -> None:
    """Append raw rows to the named feed or to the responses, partitioned by fetch day.

    Existing data is never overwritten. Rows appended twice are deduplicated downstream.
    """
    configure(df.sparkSession)
    rebalanced_df = df.withColumn(_FETCH_DAY, F.to_date("fetched_at")).hint(
        "rebalance", _FETCH_DAY
    )
    writer = rebalanced_df.write.options(**WRITE_OPTIONS, **TIMESTAMP_OPTIONS)
    writer.save(f"{folder}/{name}.{file_format}", file_format, "append", _FETCH_DAY)


def ingest_delivery(
    spark: SparkSession, delivery_dir: str, folder: str, file_format: str = "parquet"
) -> list[str]:
    """Append every feed in `delivery_dir` to the landing zone and return the ingested feed names.

    `delivery_dir` must have the same layout as a landing folder.
    """
    schemas = {feed.name: feed.schema for feed in feeds.ALL_FEEDS}
    schemas[feeds.RESPONSES_NAME] = feeds.RESPONSES_SCHEMA
    file_names = set(Folder(configure(spark), delivery_dir).names(f"*.{file_format}"))

    def ingest_feed(name: str) -> None:
        df = _FeedFiles(spark, delivery_dir, name, file_format, schemas[name]).scan(
            date.min, date.max
        )
        append_to_landing(df, name, folder, file_format)

    delivered_feeds = [
        name for name in schemas if f"{name}.{file_format}" in file_names
    ]
    return list(map_parallel(spark, ingest_feed, delivered_feeds))


def summarize_landing(landing: Landing) -> DataFrame:
    """Return the row count and `seq` range per `feed` and `fetch_day` of a file-backed landing.

    `misfiled` counts rows stored outside their fetch day's partition. Rows in the wrong partition
    are missed by their own nightly run; rows outside any partition are scanned by every run.
    """
    path_day = F.regexp_extract("_metadata.file_path", f".*/{_FETCH_DAY}=([^/]+)/", 1)
    day = F.to_date("fetched_at")
    columns = [
        day.alias(_FETCH_DAY),
        "seq",
        (path_day != day.cast("string")).alias("misfiled"),
    ]
    feed_dfs = (
        landing.read(feed).select(F.lit(feed.name).alias("feed"), *columns)
        for feed in feeds.ALL_FEEDS
    )
    return (
        union_all(feed_dfs)
        .groupBy("feed", _FETCH_DAY)
        .agg(
            F.count("*").alias("landed_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_if("misfiled").alias("misfiled"),
        )
    )


class _FeedFiles:
    """The file listing of one feed. Files outside a `fetch_day` partition are never pruned."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        name: str,
        file_format: str,
        schema: str,
    ) -> None:
        self._folder = Folder(spark, landing) / f"{name}.{file_format}"
        is_partitioned = any(self._folder.names(f"{_FETCH_DAY}=*"))
        self._names = sorted(self._folder.names("[^_.]*")) if is_partitioned else None

        @cache
        def load(*paths: str) -> DataFrame:
            return spark.read.load(
                list(paths), file_format, schema, recursiveFileLookup=True
            )

        self._load = load

    def scan(self, first: date, last: date) -> DataFrame:
        def should_read(name: str) -> bool:
            column, _, day = name.partition("=")
            return column != _FETCH_DAY or first.isoformat() <= day <= last.isoformat()

        if self._names is None:
            return self._load(self._folder.path)
        return self._load(
            *[(self._folder / name).path for name in self._names if should_read(name)]
        )


def _to_utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(timezone.utc).date()
