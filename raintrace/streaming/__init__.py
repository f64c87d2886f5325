"""Structured Streaming jobs: landing, first-arrival de-duplication, daily counts
and linking of newly landed samples.

Exactly once across restarts: every micro-batch writes into a folder named
after its batch id with overwrite, so a batch replayed after a failure
replaces its own partial output and never duplicates it; the source offsets
and any aggregation state live in the checkpoint.  Keyed results (first
arrival, running counts, linked samples) are written as per-batch changes and
resolved per key when read (``read_*`` functions).
"""
