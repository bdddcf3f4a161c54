"""Structured Streaming jobs over the ledger and the request feed."""
