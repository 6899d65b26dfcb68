"""Graph analyses of mentions and replies between accounts and statuses."""
