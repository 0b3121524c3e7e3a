"""Structured Streaming jobs: raw landing, typed silver streams and continuously
maintained gold tables.  Every query has its own checkpoint, so a stopped or failed
query restarts where it stopped."""
