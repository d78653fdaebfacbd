"""Column expressions for raw delimited text (parsing, splitting, missing values)."""
