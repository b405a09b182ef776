"""Data quality reports for the feeds: parse failures, duplicates, orphan keys and anomalies."""
