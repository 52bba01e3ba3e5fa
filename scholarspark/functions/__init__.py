"""Column expressions for text, JSON values, timestamps and numbers."""
