"""Scalable query patterns: checkpointing, skew-safe joins, row numbering and ranking."""
