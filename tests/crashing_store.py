"""A store with fault injection, for recovery tests."""

from __future__ import annotations

from keelwatch import Store


class CrashingStore(Store):
    """Raises once, right after the next successful write to the table assigned to `armed`."""

    armed = None

    def write(self, table, rows, **options):
        metrics = super().write(table, rows, **options)
        if table is self.armed:
            self.armed = None
            raise OSError("a made-up crash")
        return metrics
