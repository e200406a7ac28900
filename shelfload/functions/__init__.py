"""Column expressions for casting, text normalization, name sanitization and CSV parsing."""
