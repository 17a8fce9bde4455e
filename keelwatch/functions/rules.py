"""Business rules that classify deadlines, rest and stock. `days_left` is signed and nullable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_CERTIFICATE_STATUSES = ("critical", "expired")


def certificate_status(
    days_left: Column, critical_days: int = 7, warning_days: int = 30
) -> Column:
    """Return `expired`, `critical`, `expiring_soon` or `valid`, or `unknown` if expiry is null."""
    return (
        F.when(days_left > warning_days, "valid")
        .when(days_left > critical_days, "expiring_soon")
        .when(days_left >= 0, "critical")
        .when(days_left < 0, "expired")
        .otherwise("unknown")
    )


def job_status(is_finished: Column, days_left: Column) -> Column:
    """Return `done`, `overdue` or `open`. Unfinished jobs due today or with no due date are open."""
    return F.when(is_finished, "done").when(days_left < 0, "overdue").otherwise("open")


def qhse_status(is_closed: Column, days_left: Column, due_days: int) -> Column:
    """Return `closed`, `overdue`, `due_soon` or `open`. A null due date defaults to `open`."""
    return (
        F.when(is_closed, "closed")
        .when(days_left < 0, "overdue")
        .when(days_left <= due_days, "due_soon")
        .otherwise("open")
    )


def rest_severity(deficit_hours: Column) -> Column:
    """Classify a rest deficit as `none`, `minor` (under 1 hour), `major` (under 2) or `critical`."""
    return (
        F.when(deficit_hours >= 2, "critical")
        .when(deficit_hours >= 1, "major")
        .when(deficit_hours > 0, "minor")
        .when(deficit_hours <= 0, "none")
    )


def below_minimum(quantity: Column, minimum: Column) -> Column:
    """Return whether `quantity` is strictly below `minimum`, or false if either is null."""
    return F.coalesce(quantity < minimum, F.lit(False))


def stock_alert_level(quantity: Column) -> Column:
    """Classify below-minimum stock as `low` if positive, otherwise `out` (including negatives)."""
    return F.when(quantity > 0, "low").otherwise("out")


def voyage_status(arrival: Column) -> Column:
    """Return `active` if `arrival` is null, otherwise `completed`, even for a future arrival."""
    return F.when(arrival.isNull(), "active").otherwise("completed")


def contract_band(days_left: Column, warning_days: int, notice_days: int) -> Column:
    """Return `expired`, `within_30d`, `within_60d` or `ok`, or `unknown` if the end date is null.

    The numbers in the `within_*` labels come from `warning_days` and `notice_days`.
    """
    return (
        F.when(days_left > notice_days, "ok")
        .when(days_left > warning_days, f"within_{notice_days}d")
        .when(days_left >= 0, f"within_{warning_days}d")
        .when(days_left < 0, "expired")
        .otherwise("unknown")
    )
