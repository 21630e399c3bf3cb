"""Column expressions for dates, unit conversions, exact sums, JSON values and display formatting."""
