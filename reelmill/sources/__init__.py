"""Readers and writers for input tables, files, archives, databases and mutable tables."""
