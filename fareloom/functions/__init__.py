"""Column expressions for text, timestamps and exact arithmetic, using only built-in Spark functions (no UDFs)."""
