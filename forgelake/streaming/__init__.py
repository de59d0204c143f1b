"""Structured Streaming jobs over raw lines as collection runs append them."""
