"""Structured Streaming jobs over landed files.

Every job reads a folder of landed Parquet files incrementally with a
declared schema and keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off; a full reload is a run with a fresh
checkpoint folder.  Sinks that merge (the catalogue, the live counts) use
``foreachBatch`` with keyed, idempotent merges into a versioned store, so a
batch replayed after a stop between its write and its progress record
changes nothing.
"""
