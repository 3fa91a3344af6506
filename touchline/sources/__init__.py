"""Readers of landed report data and uploads, and the stored lead tables."""
