"""Ingestion jobs for raw landing lines: validation, schema drift handling and exactly-once loading."""
