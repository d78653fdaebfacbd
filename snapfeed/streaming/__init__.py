"""Structured Streaming jobs for arriving extract files, change batches and feed listings."""
