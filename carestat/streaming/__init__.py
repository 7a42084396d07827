"""Structured Streaming jobs over the admissions feed."""
