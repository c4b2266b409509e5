"""Structured Streaming jobs that keep the lake, warehouse and progress reports up to date until cutover."""
