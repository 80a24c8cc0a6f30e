"""Column expressions: time alignment, names, labels and parsing helpers."""
