"""Readers for landed and stored tables, and writers for results."""
