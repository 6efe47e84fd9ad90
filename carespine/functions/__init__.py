"""Column expressions: field cleaning, taxonomy slots, name keys and name similarity."""
