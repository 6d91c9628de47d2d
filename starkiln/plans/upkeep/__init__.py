"""Table maintenance: storage usage, file layout and stale file reporting."""
