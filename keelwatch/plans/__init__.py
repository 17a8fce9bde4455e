"""Batch jobs that turn landed feeds into stored tables, KPIs, reports and exports."""
