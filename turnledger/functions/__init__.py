"""Column expressions: JSON fields, UTC timestamp arithmetic, event predicates and text cleaning."""
