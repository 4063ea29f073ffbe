"""Column-level helpers: tick schemas, strict JSON parsing and time arithmetic."""
