"""Declared schemas, table readers and the versioned catalogue store."""
