"""fianchetto: Spark jobs over a catalogue of rated, tagged chess puzzles.

The package loads landed puzzle records in batch or as a resumable stream,
keeps the catalogue and its tag link tables current with keyed upserts and
backfills, profiles and filters puzzles by tag and rating, draws
deterministic rating-stratified samples for one request or a whole table of
requests, and turns selections into worksheet and answer-key tables.

Layout:
    functions/  column expressions (tokenising, labels, chess text)
    sources/    declared schemas, table readers, the versioned catalogue store
    operators/  DataFrame-to-DataFrame building blocks
    plans/      named jobs that read a folder of tables and return a result
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
