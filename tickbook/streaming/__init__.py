"""Structured Streaming jobs over the live bus, upload folders and publish outcomes."""
