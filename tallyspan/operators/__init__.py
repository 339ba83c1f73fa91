"""Distributed algorithms shared across jobs.

Points are rows with a BIGINT ``id`` and an ``ARRAY<DOUBLE>`` ``vec``. All vectors are finite and
have the same dimension, and distance is Euclidean. Most operators take ``by``, the grouping columns
that split the rows into independent sets. Null is a valid key, and without ``by`` the whole table
is one set. Ties go to the smallest id, so results do not depend on row order or partitioning.
"""
