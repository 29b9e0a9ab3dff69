"""Job config parsing, task planning, refresh config generation and job orchestration."""
