"""Report views: pivot measure tables from long to wide format and export them as CSV."""
