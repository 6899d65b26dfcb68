"""Iterative graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

A vertex's adjacency list is never collected in a single task, and every loop checkpoints to shared storage.
"""
