"""Engagement metrics over the archive."""
