"""Readers and writers for source tables, CSV and postal files, scratch tables and atomic releases."""
