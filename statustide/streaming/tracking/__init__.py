"""Stateful streaming jobs that incrementally maintain tables of statuses, authors, hashtags and words."""
