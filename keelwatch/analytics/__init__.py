"""Analytics beyond the dashboard: meters, maintenance, voyages, crew, stock and feeds."""
