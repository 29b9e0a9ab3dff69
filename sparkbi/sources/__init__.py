"""Readers for tables, CSV files, directories and spreadsheets."""
