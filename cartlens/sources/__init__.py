"""Schemas, readers and writers for the order tables and the catalogue refresh file."""
