"""Column expressions: text cleaning, metadata extraction, recoding rules."""
