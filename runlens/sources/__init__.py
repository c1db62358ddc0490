"""Readers and writers for input tables, envelope files and stored tables."""
