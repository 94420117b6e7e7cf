"""Readers: the survey tables, the instrument, raw tab-separated files and export lines."""
