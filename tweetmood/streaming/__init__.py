"""Structured Streaming versions of the corpus scoring job."""
