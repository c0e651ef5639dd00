"""Declared schemas, readers and writers for the deadline tables."""
