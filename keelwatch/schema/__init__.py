"""Schema definitions for the landed feeds and stored tables."""
