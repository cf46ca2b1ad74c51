"""Column expressions: number parsing, accuracy metrics and helpers for generating SQL over wide tables."""
