"""Status data sources: the message schema, stored tables, broker topics and topic replays."""
