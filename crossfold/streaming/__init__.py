"""Structured Streaming jobs: incremental compiles and continuously maintained facts."""
