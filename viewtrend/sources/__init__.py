"""Readers for the landed log tables and for the raw daily files."""
