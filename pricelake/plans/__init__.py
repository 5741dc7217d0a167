"""Batch jobs that change the stored tables: loads, corrections and maintenance."""
