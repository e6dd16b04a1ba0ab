"""Column expressions: statuses, labels, strict parsing, text normalization and date arithmetic."""
