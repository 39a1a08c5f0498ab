"""Structured Streaming jobs over broker records, text lines and number feeds."""
