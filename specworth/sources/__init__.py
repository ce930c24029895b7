"""Readers and writers for input tables, CSV exports, stored results and the text report."""
