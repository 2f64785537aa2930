"""Structured Streaming jobs over departure uploads."""

__all__ = [
]
