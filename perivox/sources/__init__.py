"""Readers and writers for input tables, uploads, result stores and exported files."""
