"""Readers for the observation tables, raw CSV lines and CSV files, and CSV sinks."""
