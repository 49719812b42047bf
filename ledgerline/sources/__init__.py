"""Readers for the finance tables and for dropped files."""
