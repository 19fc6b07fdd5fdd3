"""Named jobs.  Each takes a session and the folder holding the catalogue's
tables (one Parquet dataset per table) and returns its result as a
DataFrame; jobs that publish tables write them under the session's shared
checkpoint folder and return what they wrote, read back."""
