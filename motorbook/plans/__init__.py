"""The dependency graph of the twelve tables, and the jobs that build and write them."""
