"""Readers for message-log tables, raw topics and warehouse tables."""
