"""Data sources and sinks: landing folders, the Parquet archive and the warehouse."""
