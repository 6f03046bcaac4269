"""Structured Streaming jobs. Each commits its micro-batches to a store exactly once."""
