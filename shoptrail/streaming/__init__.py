"""Structured Streaming jobs over the event, request and prediction topics."""
