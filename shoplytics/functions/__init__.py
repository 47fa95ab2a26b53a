"""Column expressions: decoding, time handling, normalization, labels, tiers."""
