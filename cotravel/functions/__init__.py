"""Column expressions: time arithmetic, line parsing and report formats."""
