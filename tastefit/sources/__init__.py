"""Rating data readers, and atomic writes so an interrupted job never leaves a partial table."""
