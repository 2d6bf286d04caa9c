"""Column expressions for type casting, data cleaning, payload parsing, paths and dates."""
