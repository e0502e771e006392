"""Column expressions: typed values from raw text, keyword rules, code lookups, time buckets, exact rounding."""
