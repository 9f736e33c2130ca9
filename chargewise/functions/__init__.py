"""Column expressions: strict casts, exact rounding, JSON payloads, domain rules."""
