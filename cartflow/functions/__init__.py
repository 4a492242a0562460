"""Column expressions for money and time."""
