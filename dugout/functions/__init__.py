"""Column expressions: scoring rules, ids, dates, rates and code tables."""
