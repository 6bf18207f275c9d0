"""Column expressions: surrogate keys, strict parsing, labels."""
