"""Readers for the raw sources and the staging layer."""
