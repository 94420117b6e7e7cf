"""Column expressions: scoring, banding, decoding, exact share rounding, text cleaning."""
