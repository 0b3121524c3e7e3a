"""Readers and writers: broker topics, captured files, captured HTTP responses, tables."""
