"""Read-only data-quality checks, profiles and reconciliations."""
