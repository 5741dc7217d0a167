"""Read-only reports over the stored tables and the raw feeds."""
