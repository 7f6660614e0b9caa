"""Column functions and per-page HTML helpers."""
