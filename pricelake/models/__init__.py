"""Statistical models fitted to closes and ticks."""
