"""Structured Streaming jobs: upsert of deliveries and incremental rescoring."""
