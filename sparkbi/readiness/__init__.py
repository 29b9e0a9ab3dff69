"""Load status of warehouse tables and readiness checks for their downstream jobs."""
