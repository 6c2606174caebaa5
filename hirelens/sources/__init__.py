"""Readers for stored tables and CSV files, the page extractor, and sinks."""
