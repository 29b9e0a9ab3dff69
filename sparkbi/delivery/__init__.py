"""Send user records to external services and track delivery status."""
