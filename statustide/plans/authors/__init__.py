"""Per-author analyses. The data may be skewed, as one automated account can post a large share of all statuses."""
