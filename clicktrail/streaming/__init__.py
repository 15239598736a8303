"""Structured Streaming jobs: window dashboards, stateful flags, message
decoding, landing, forwarding and publishing."""
