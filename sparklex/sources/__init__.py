"""Table readers, file sinks, the shared workspace and page fetching."""
