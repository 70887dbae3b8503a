"""Scalar column functions: numbers from dirty values."""
