"""Machine learning models for pricing, reserving and claim investigation."""
