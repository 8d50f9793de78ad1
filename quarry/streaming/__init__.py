"""Incremental jobs on Structured Streaming: files are processed as they land, with checkpoints."""
