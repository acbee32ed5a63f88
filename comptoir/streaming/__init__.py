"""Structured Streaming versions of the row rules: they react to arriving rows
and, once a stream is fully processed, equal their batch twins."""
