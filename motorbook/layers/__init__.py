"""Bronze, silver and gold tables, defined as pure DataFrame transformations."""
