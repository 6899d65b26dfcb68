"""Maintenance jobs that keep stored tables up to date as statuses are redelivered or deleted."""
