"""Column expressions for text, lenient parsing, money and local time."""
