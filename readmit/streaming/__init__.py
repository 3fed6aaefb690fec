"""Structured Streaming jobs: exactly-once batch scoring, document history and a live worklist snapshot."""
