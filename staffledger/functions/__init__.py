"""Column expressions for exact decimal arithmetic, dates, text and the company's pay policy."""
