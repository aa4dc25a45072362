"""Readers for the trade tables, delivered text files and streams."""
