"""Structured Streaming jobs: deliveries into state and statuses, events into live reports."""
