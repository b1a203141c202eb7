"""Document publishing and end-to-end scheduled jobs."""
