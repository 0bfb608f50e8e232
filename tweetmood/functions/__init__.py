"""Column -> Column building blocks: text, hashing, times, corpus paths and lines."""
