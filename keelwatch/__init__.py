"""Fleet-operations analytics on PySpark: from landed JSON feeds to tables, KPIs and reports."""

import logging

from keelwatch.plans.audit import LoadFailed
from keelwatch.plans.derived import DerivedTables
from keelwatch.plans.extract import Mode
from keelwatch.plans.load import LoadOptions, run_load
from keelwatch.session import start_session
from keelwatch.settings import Settings
from keelwatch.sources.landing import Landing
from keelwatch.sources.partitions import Layout
from keelwatch.sources.store import Store

logging.getLogger(__name__).addHandler(logging.NullHandler())

__all__ = [
    "DerivedTables",
    "Landing",
    "Layout",
    "LoadFailed",
    "LoadOptions",
    "Mode",
    "Settings",
    "Store",
    "run_load",
    "start_session",
]
