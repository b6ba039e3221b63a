"""Column expressions for wire formats, timestamps and event field validation."""
