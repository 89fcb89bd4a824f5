"""Readers: stored tables, the topic (batch or stream) and the listing API."""
