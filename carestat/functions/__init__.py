"""Scalar column functions built from Spark's built-in expressions."""
