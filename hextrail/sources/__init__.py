"""Readers and writers for input tables, data exchange files and stored tables."""
