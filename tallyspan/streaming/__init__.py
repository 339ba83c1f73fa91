"""Structured Streaming jobs.

Jobs are designed for scheduled runs: each call processes the files added since the last call with
the same ``output_dir``, then stops and returns the stored result. Source paths use the glob
``{name.parquet}`` because a table may be a directory or a single file, and the streaming file
source accepts only directories and globs.
"""
