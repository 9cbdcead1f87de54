"""Streaming jobs: incremental price merges and daily news texts."""
