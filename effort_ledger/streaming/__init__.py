"""Continuous versions of the imports, as Structured Streaming queries over file streams."""
