"""Hashtag analyses. Hashtags are case-sensitive and deduplicated per status, and empty values are dropped."""
