"""Reusable relational operators: ordered scans, transforms, statistics, models."""
