"""Readers and writers: stored tables, raw match documents and CSV reports."""
