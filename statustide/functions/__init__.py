"""Column expressions for the scalar rules. All run in the JVM and support batch and streaming DataFrames."""
