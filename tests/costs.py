"""Collect Spark input, shuffle and output metrics for a code block using a temporary event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Cost:
    rows_read: int = 0
    bytes_written: int = 0
    largest_task: int = 0
    shuffled_by_stage: Counter = field(default_factory=Counter)

    def add(self, task_event: dict) -> None:
        metrics = task_event["Task Metrics"]
        shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        shuffle_records_written = metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.rows_read += metrics["Input Metrics"]["Records Read"]
        self.bytes_written += metrics["Output Metrics"]["Bytes Written"]
        self.largest_task = max(self.largest_task, shuffle_records_read)
        self.shuffled_by_stage[task_event["Stage ID"]] += shuffle_records_written


@contextmanager
def measure_cost(spark: SparkSession) -> Iterator[Cost]:
    """Yield a `Cost` that is populated with task metrics when the block exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    cost = Cost()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield cost
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_text().splitlines()):
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                cost.add(event)
