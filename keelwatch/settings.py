"""The run timestamp and business thresholds that affect a job's results."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.keelwatch."
_PARSERS = {
    "datetime": datetime.fromisoformat,
    "date": date.fromisoformat,
    "int": int,
    "float": float,
}


def micros_to_datetime(micros: int) -> datetime:
    """Convert a Spark `unix_micros` value to a UTC datetime, regardless of the local time zone."""
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


@dataclass(frozen=True)
class Settings:
    """Parameters for one run. The system clock is never read, so any date can be rerun.

    Attributes:
        now: The run timestamp. A naive datetime is treated as UTC.
        delta_days: The lookback window of a nightly load, in days.
        history_start: The earliest date covered by a weekly catch-up load.
        cert_critical_days: A certificate with at most this many days left is critical.
        cert_warning_days: A certificate with at most this many days left is expiring soon.
        rest_hours_required: The minimum daily rest hours per crew member.
        weekly_rest_hours: The minimum rest hours per crew member in any seven-day window.
        default_min_quantity: The minimum stock level for parts that do not specify one.
        qhse_due_days: A QHSE report due within this many days is due soon.
        engine_hours_days: The lookback window for recent running hours, in days.
        violation_days: The lookback window for recent rest violations, in days.
        contract_warning_days: A crew contract with at most this many days left is expiring.
        contract_notice_days: The wider notice window for contracts nearing expiry, in days.
    """

    now: datetime
    delta_days: int = 7
    history_start: date = date(2000, 1, 1)
    cert_critical_days: int = 7
    cert_warning_days: int = 30
    rest_hours_required: float = 10.0
    weekly_rest_hours: float = 77.0
    default_min_quantity: int = 2
    qhse_due_days: int = 30
    engine_hours_days: int = 7
    violation_days: int = 30
    contract_warning_days: int = 30
    contract_notice_days: int = 60

    def __post_init__(self) -> None:
        aware_now = (
            self.now if self.now.tzinfo else self.now.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(self, "now", aware_now.astimezone(timezone.utc))

    @classmethod
    def from_conf(cls, spark: SparkSession, now: datetime) -> Settings:
        """Build default settings for `now`, applying any `spark.keelwatch.<attribute>` overrides."""
        values = {"now": now}
        for field in fields(cls):
            if raw_value := spark.conf.get(CONF_PREFIX + field.name, None):
                values[field.name] = _PARSERS[field.type](raw_value)
        return cls(**values)

    @property
    def today(self) -> date:
        """The UTC date of the run."""
        return self.now.date()

    @property
    def recent_since(self) -> datetime:
        """The start of the lookback window for recent running hours."""
        return self.now - timedelta(days=self.engine_hours_days)

    def day(self, offset: int) -> date:
        """Return the run date plus `offset` days; negative offsets give earlier dates."""
        return self.today + timedelta(days=offset)

    def midnight(self, offset: int = 0) -> datetime:
        """Return the start of the UTC day that is `offset` days after the run date."""
        return datetime.combine(self.day(offset), time.min, timezone.utc)
