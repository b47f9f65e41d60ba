"""Column expressions: text patterns, cleaning chains, stemming, word lookups."""
