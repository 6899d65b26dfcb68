"""Jobs that export windowed results as CSV files, change feeds or messages."""
