"""Dashboard jobs that run saved tile queries and data extracts with per-job filters."""
