"""Column expressions for URLs, months, chunk names and plan fields."""
