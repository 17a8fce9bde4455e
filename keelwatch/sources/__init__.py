"""File I/O for the landed feeds, the table store and scratch space."""
