"""Readers for the landed tables and writers for per-ticker files."""
