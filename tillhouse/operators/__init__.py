"""Domain-agnostic, skew-safe DataFrame operators. None sends all of a key's rows to one task."""
