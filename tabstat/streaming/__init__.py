"""Incremental loads and streaming upserts with restartable progress."""
