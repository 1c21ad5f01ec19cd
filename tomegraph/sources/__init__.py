"""Readers and writers for input tables, interchange files and persisted tables."""
