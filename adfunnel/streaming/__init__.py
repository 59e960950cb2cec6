"""Structured Streaming jobs: landing, relays, keyed reports and first-seen state."""
