"""Column expressions for text, dates, numbers and business rules."""
