"""Readers for landed feeds and settings, and table storage utilities."""
