"""Write test records as Parquet files in a landing folder."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keelwatch.schema import feeds

_TYPES = {"seq": pa.int64(), "fetched_at": pa.timestamp("us"), "page_no": pa.int32()}
COLUMNS = {
    **{feed.name: feed.columns for feed in feeds.ALL_FEEDS},
    feeds.RESPONSES_NAME: ["seq", "fetched_at", "feed", "vessel_id", "page_no", "body"],
}


def write_feed(path: Path, feed_name: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file for a feed, serializing dict payloads as JSON."""
    schema = pa.schema(
        (column, _TYPES.get(column, pa.string())) for column in COLUMNS[feed_name]
    )
    serialized_rows = [
        {
            column: json.dumps(value) if isinstance(value, dict) else value
            for column, value in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(serialized_rows, schema), path)


def write_landing(folder: Path, rows_by_feed: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all feed and response files. Those missing from `rows_by_feed` are written empty."""
    for feed_name in COLUMNS:
        write_feed(
            folder / f"{feed_name}.parquet", feed_name, rows_by_feed.get(feed_name, [])
        )
    return str(folder)
