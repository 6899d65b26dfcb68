"""Structured Streaming jobs over the status topic.

Each ``run_*`` function is a job that takes a topic and a directory, resumes from the checkpoints in that
directory, and returns when a replay finishes. Query functions take ``(spark, data_dir)``, run a job on the
recorded log and read back its output.
"""
