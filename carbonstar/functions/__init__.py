"""Column expressions for string parsing, dates, units, labels and selections."""
