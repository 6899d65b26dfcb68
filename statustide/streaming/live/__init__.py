"""The live application: topic ingestion and the six feature streams."""
