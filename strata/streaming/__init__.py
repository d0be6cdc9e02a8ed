"""Streaming jobs: continuous landing and incrementally maintained results."""
