"""Column expressions for parsing, rounding, business rules and display formatting."""
