"""Column-level building blocks: each takes and returns ``Column`` objects."""
