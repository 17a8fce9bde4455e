"""Display formatting for reports and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The printed fleet report uses French formatting conventions: "j" (jours) stands for days.
CELL_WIDTH = 28
DATE_PATTERN = "dd/MM/yyyy"
TIME_PATTERN = "dd/MM/yyyy HH:mm"
SHORT_TIME_PATTERN = "dd/MM/yy HH:mm"
LONG_DASHES = "–—"
DAYS_SUFFIX = "j"
NULL_PLACEHOLDER = "-"
IN_PROGRESS_LABEL = "En cours"
LABEL_SEPARATOR = " — "


def format_full_name(first_name: Column, last_name: Column) -> Column:
    """Join first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def format_partial_name(first_name: Column, last_name: Column) -> Column:
    """Join first and last name with a space, treating nulls as empty strings."""
    return format_full_name(
        F.coalesce(first_name, F.lit("")), F.coalesce(last_name, F.lit(""))
    )


def format_series_label(vessel_name: Column, component_name: Column) -> Column:
    """Build a component's chart legend label, returning null if either name is null."""
    return F.concat(vessel_name, F.lit(LABEL_SEPARATOR), component_name)


def truncate_cell(text: Column) -> Column:
    """Truncate text to the cell width of the printed report."""
    return F.substring(text, 1, CELL_WIDTH)


def format_plain_cell(text: Column) -> Column:
    """Truncate a cell and replace long dashes and nulls with hyphens, for basic printer fonts."""
    # Unlike `translate`, `replace` does not rebuild the string when there is no match.
    cell = truncate_cell(text)
    for dash in LONG_DASHES:
        cell = F.replace(cell, F.lit(dash), F.lit("-"))
    return F.coalesce(cell, F.lit(NULL_PLACEHOLDER))


def format_hours(hours: Column) -> Column:
    """Format hours with two decimal places, or one if the second is zero."""
    return F.regexp_replace(hours.cast("string"), "0$", "")


def format_status_label(status: Column) -> Column:
    """Format a status as a heading: `expiring_soon` becomes `EXPIRING SOON`."""
    return F.upper(F.translate(status, "_", " "))


def format_days(days: Column) -> Column:
    """Append the unit suffix to a number of days, preserving its decimal places."""
    return F.concat(days.cast("string"), F.lit(DAYS_SUFFIX))


def format_thousands(number: Column) -> Column:
    """Format a number with no decimals and a space as the thousands separator."""
    return F.translate(F.format_number(number, 0), ",", " ")
