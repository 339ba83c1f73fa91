"""Column expressions shared by all jobs, including word tokenisation and point validation.

Text is never normalised: case, punctuation and Unicode form are all significant. Lengths and sort
order use UTF-16 code units to match JVM strings, so jobs sort text by its UTF-16BE encoding.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed for all random operations; can be overridden per job.
DEFAULT_SEED = 1211142


def words(text_col: str) -> Column:
    """Split a text column into words on single spaces.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty string yields
    one empty token, while a null or all-space string yields an empty array.
    """
    trimmed = F.rtrim(text_col)
    has_words = (trimmed != "") | (F.col(text_col) == "")
    return F.when(has_words, F.split(trimmed, " ")).otherwise(F.array())


def utf16_length(text_col: str) -> Column:
    """Return the length in UTF-16 code units. A character above U+FFFF counts as two."""
    return (F.octet_length(F.encode(text_col, "UTF-16BE")) / 2).cast("long")


def most_frequent(text: str, count: str) -> Column:
    """Aggregate a frequency table to the text with the highest count.

    Ties are broken by ascending UTF-16 order. Null texts are ignored, and the result is null if
    there are no non-null texts.
    """
    sort_key = F.when(
        F.col(text).isNotNull(), F.struct(-F.col(count), F.encode(text, "UTF-16BE"))
    )
    return F.min_by(text, sort_key)


def has_finite_coordinates(lat_col: str = "lat", lon_col: str = "lon") -> Column:
    """Return true if neither coordinate is null, NaN or infinite.

    Spark orders NaN above infinity, so range predicates suffice and are pushed down to Parquet.
    """
    return (
        (F.col(lat_col) > -math.inf)
        & (F.col(lat_col) < math.inf)
        & (F.col(lon_col) > -math.inf)
        & (F.col(lon_col) < math.inf)
    )


def all_finite(vec_col: str) -> Column:
    """Return true if the vector is non-empty with no null, NaN or infinite values. Never null."""
    # array_contains returns null instead of false when the array contains a null.
    is_finite = (
        ~F.array_contains(vec_col, math.nan)
        & (F.array_min(vec_col) > -math.inf)
        & (F.array_max(vec_col) < math.inf)
    )
    return F.coalesce(is_finite, F.lit(False))


def is_valid_vector(vec_col: str, dimension: int) -> Column:
    """Return true if the vector has exactly ``dimension`` values, all finite."""
    return (F.size(vec_col) == dimension) & all_finite(vec_col)


def random_sort_key(key_col: str, seed: int | Column = DEFAULT_SEED) -> Column:
    """Return a pseudorandom sort key: the MD5 hash of ``<seed>:<key>``.

    Unlike ``rand()``, it is deterministic across partitionings, task retries and SQL engines.
    """
    return F.md5(
        F.concat(F.lit(seed).cast("string"), F.lit(":"), F.col(key_col).cast("string"))
    )
