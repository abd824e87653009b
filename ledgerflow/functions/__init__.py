"""Column expressions: tokenizers, line splitting, parity, prefixes and count-map helpers."""
