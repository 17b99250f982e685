"""Structured Streaming versions of the daily report and the line-key audit."""
