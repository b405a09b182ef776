"""Structured Streaming jobs that read from the landing folders and keep warehouse tables up to date.

Each job is a function that takes a `StreamContext`, starts its queries and returns them. Restarting it
with the same context resumes from the checkpoint, with no data loss or duplicates.
"""
