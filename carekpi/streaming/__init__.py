"""Incremental jobs on Structured Streaming: landing, month totals, alerts and rankings."""
