"""Column expressions for dates, holidays, money and text, using only built-in Spark functions."""
