"""Structured Streaming jobs: incremental price loads and continuously maintained outlier alerts."""
