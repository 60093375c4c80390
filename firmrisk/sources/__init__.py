"""Readers for tables, CSV exports and workbooks, and the store that jobs write to."""
