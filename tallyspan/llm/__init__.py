"""Prepare text corpora for language-model training: filter, deduplicate, mix, pack and shard.

Each module defines a DataFrame transformation, followed by a job that applies it to a directory of
tables. Transformations that add columns overwrite input columns with the same names and pass all
others through. Nothing else in the library imports this package.
"""

# A word is a run of characters other than ASCII whitespace (space, tab through carriage return).
# This matches how Python's bytes.split() tokenises UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
