"""Output sinks: versioned Parquet tables, CSV directories, Kafka topics and the console."""
