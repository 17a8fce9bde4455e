"""A Store spy that records which partitions are read, for testing a job's I/O cost."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

from keelwatch import Store
from keelwatch.schema.tables import Table


class SpyStore(Store):
    def __init__(self, *args) -> None:
        super().__init__(*args)
        self.watch()

    def watch(self) -> None:
        """Reset recorded reads and track only the Parquet files that currently exist."""
        self._stored = set(Path(self.root.path).rglob("*.parquet"))
        self._opened: set[Path] = set()

    def read(self, table, **options):
        df = super().read(table, **options)
        files = self._stored & {Path(urlparse(uri).path) for uri in df.inputFiles()}
        self._opened.update(file.parent.relative_to(self.root.path) for file in files)
        return df

    def days_opened(self, table: Table) -> set[str]:
        partitions = (path for path in self._opened if path.is_relative_to(table.name))
        return {
            path.relative_to(table.name).parts[1].removeprefix("period=")
            for path in partitions
        }

    def partitions_opened(self) -> Counter:
        return Counter(path.parts[0] for path in self._opened)

    def days_last_written(self, table: Table) -> set[str]:
        latest_version_dir = max(Path(self.root.path, table.name).iterdir())
        return {
            path.name.removeprefix("period=")
            for path in latest_version_dir.glob("period=*")
        }

    def versions(self) -> set[Path]:
        return set(Path(self.root.path).rglob("v0*"))
