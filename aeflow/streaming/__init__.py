"""Structured Streaming jobs: new files are picked up as they land and carried to
the stored tables in micro-batches, with progress in a checkpoint."""
