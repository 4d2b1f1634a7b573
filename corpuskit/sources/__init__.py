"""Readers for the post tables and their exported CSV files."""
