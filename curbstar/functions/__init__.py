"""Column expressions for scalar values: text, numbers, dates, keys and ratios."""
