"""Daily, weekly and monthly panels of bars joined with external feeds."""
