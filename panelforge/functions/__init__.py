"""Column expressions: normalization of raw text, year sets, location categories."""
