"""Update stored tables incrementally, one batch of new records at a time.

Jobs never reread earlier input and write only the rows that a batch changes. Batch ids must be strictly increasing.
Writes are idempotent: replaying a batch, for example after an interruption, is a no-op.
"""
