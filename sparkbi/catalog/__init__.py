"""Lookups for projects, workbooks, views and dashboards in the report catalog."""
