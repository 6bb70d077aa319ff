"""Streaming upserts that keep current tables up to date from feeds."""
