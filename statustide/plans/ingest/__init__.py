"""Parsing of recorded topic logs, and data quality audits of producer and broker output."""
