"""Readers for stored tables and feed archives, and writers for reports."""
