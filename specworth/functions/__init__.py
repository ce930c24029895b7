"""Column expressions for monetary arithmetic, seeded random draws, CSV fields and text."""
