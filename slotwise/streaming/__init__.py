"""Structured Streaming jobs: admission of booking requests as they arrive."""
