"""Table readers, sinks, key validation and stored-page extraction."""
