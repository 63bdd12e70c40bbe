"""DataFrame-to-DataFrame operators reused across jobs."""
