"""Readers and writers: raw tables, uploaded CSV bodies, CSV and JSON files."""
