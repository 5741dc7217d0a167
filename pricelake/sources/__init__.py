"""Readers and writers for stored tables, staged files, notifications and keyed records."""
