"""Batch jobs over a folder of stored tables."""
