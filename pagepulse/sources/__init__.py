"""Readers for landed and published tables, page fetching, and table writers."""
