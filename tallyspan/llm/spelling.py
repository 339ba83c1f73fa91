"""Map rare spelling variants to frequent words at edit distance 1.

Letters are partitioned into groups, and each word is represented by a vector of per-group counts.
A single edit decrements at most one count and increments at most one. The vectors are indexed in
a trie, and the search prunes branches that exceed this edit budget. Candidate words in the
reachable leaves are then verified character by character.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.batches import expand_ranges
from tallyspan.operators.blocks import map_with_targets
from tallyspan.sources.folders import checkpoint_and_count, require_checkpoint_dir

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
N_GROUPS = 12
WORDS_PER_SHARD = 40_000

# Number of most frequent letters to balance across groups. The rest are grouped by code point.
BALANCED_LETTERS = 512

# Maximum number of search states per vectorized trie traversal step.
SEARCH_BATCH_SIZE = 2**16

# Edit budget used by a search: none, the decrement, or both the decrement and the increment. The
# decrement always comes first; pairs that differ in the opposite order are found in reverse.
NOTHING, SURPLUS, BOTH = range(3)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords:
    """Non-empty words encoded as a flat code point array, with letter-group counts per word."""

    def __init__(
        self, words: pa.Array | pa.ChunkedArray, groups: dict[int, int], n_groups: int
    ):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.owner = np.repeat(np.arange(len(words)), self.lengths)

        group_lookup = np.arange(max([self.letters.max(), *groups]) + 1) % n_groups
        group_lookup[list(groups)] = list(groups.values())
        bins = self.owner * n_groups + group_lookup[self.letters]
        self.counts = np.bincount(bins, minlength=len(words) * n_groups).reshape(
            -1, n_groups
        )

    def halves(self, shorter_by: int = 0) -> np.ndarray:
        """Hash each word's prefix and suffix, sized as the halves of ``length - shorter_by``.

        A single edit leaves one half unchanged, so words at edit distance 1 share a hash.
        """
        length = (self.lengths - shorter_by)[self.owner]
        from_start = np.arange(len(self.letters)) - self.starts[self.owner]
        from_end = self.lengths[self.owner] - 1 - from_start
        powers = np.cumprod(np.full(self.lengths.max(), HASH_MULTIPLIER))
        prefix = np.where(
            from_start < length // 2, powers[from_start] * self.letters, 0
        )
        suffix = np.where(
            from_end < length - length // 2, powers[from_end] * ~self.letters, 0
        )
        return np.add.reduceat([prefix, suffix], self.starts, axis=1)


class FrequencyTrie:
    """A trie of a shard's words, keyed by count vector. Level i branches on group i's count."""

    def __init__(self, words: EncodedWords):
        self.words = words
        self.width = words.counts.max() + 2
        # Each level is sorted by (parent, count), and a node's ID is its index within the level.
        self.levels = []
        self.leaf = np.zeros(len(words.counts), np.int64)
        for counts in words.counts.T:
            branches, self.leaf = np.unique(
                self.leaf * self.width + counts, return_inverse=True
            )
            self.levels.append(branches)

        # A leaf may contain many anagrams, so index its words by both prefix and suffix hash.
        keys = (words.halves() + self.leaf.astype(np.uint64)).ravel()
        order = np.argsort(keys)
        self.keys, self.filed = keys[order], order % len(self.leaf)

    def reachable_leaves(self, counts: np.ndarray) -> Iterator[np.ndarray]:
        """Search depth-first, yielding arrays of ``counts`` row index, leaf ID and budget used."""
        counts = np.minimum(counts, self.width).T.copy()
        all_rows = np.arange(counts.shape[1])
        stack = [(0, np.stack([all_rows, 0 * all_rows, 0 * all_rows + NOTHING]))]
        while stack:
            level, states = stack.pop()
            if states.shape[1] > SEARCH_BATCH_SIZE:
                stack += [(level, half) for half in np.array_split(states, 2, axis=1)]
            elif level == len(self.levels):
                yield states
            elif states.size:
                row, node, spent = states
                has_budget = np.flatnonzero(spent < BOTH)
                count = counts[level][row]
                step = np.where(spent[has_budget] == NOTHING, -1, 1)
                source = np.concatenate([np.arange(len(row)), has_budget])
                count = np.concatenate([count, count[has_budget] + step])
                child_keys = node[source] * self.width + count
                branches = self.levels[level]
                child = np.minimum(
                    np.searchsorted(branches, child_keys), len(branches) - 1
                )
                exists = (
                    (branches[child] == child_keys)
                    & (count >= 0)
                    & (count < self.width)
                )
                found = np.flatnonzero(exists)
                spent = spent[source[found]] + (found >= len(row))
                stack.append(
                    (level + 1, np.stack([row[source[found]], child[found], spent]))
                )

    def near(self, queries: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, word) index pairs at edit distance 1, each in one direction only."""
        half_hashes = np.stack([queries.halves(), queries.halves(shorter_by=1)])
        for row, leaf, spent in self.reachable_leaves(queries.counts):
            is_shorter = (spent == SURPLUS).astype(np.intp)
            for half in range(2):
                keys = half_hashes[is_shorter, half, row] + leaf.astype(np.uint64)
                starts = np.searchsorted(self.keys, keys)
                hits = np.flatnonzero(
                    self.keys[np.minimum(starts, len(self.keys) - 1)] == keys
                )
                sizes = (
                    np.searchsorted(self.keys, keys[hits], side="right") - starts[hits]
                )
                for state, key_idx in expand_ranges(starts[hits], sizes):
                    state, word = hits[state], self.filed[key_idx]
                    in_leaf = self.leaf[word] == leaf[state]
                    state, word = state[in_leaf], word[in_leaf]
                    keep = self._verify(
                        queries, row[state], word, half, spent[state] == NOTHING
                    )
                    yield row[state[keep]], word[keep]

    def _verify(
        self,
        queries: EncodedWords,
        query: np.ndarray,
        word: np.ndarray,
        half: int,
        same_leaf: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs at edit distance 1 whose first unchanged half is ``half``."""
        words = self.words
        is_match = np.zeros(len(word), bool)
        lengths = words.lengths[word]
        len_diff = queries.lengths[query] - lengths
        for pair, pos in expand_ranges(np.zeros_like(lengths), lengths):
            chars = words.letters[words.starts[word[pair]] + pos]
            query_pos = queries.starts[query[pair]] + pos
            pair_starts = np.flatnonzero(pos == 0)
            prefix_diffs = np.where(
                chars != queries.letters[query_pos], pos, lengths[pair]
            )
            suffix_diffs = np.where(
                chars != queries.letters[query_pos + len_diff[pair]], pos, -1
            )
            first = np.minimum.reduceat(prefix_diffs, pair_starts)
            last = np.maximum.reduceat(suffix_diffs, pair_starts)

            pair = pair[pair_starts]
            is_single_edit = np.where(len_diff[pair] == 1, last < first, last == first)
            # Deduplicate symmetric same-leaf pairs: keep the one whose query has the larger letter.
            edit_pos = pair_starts + np.minimum(first, lengths[pair] - 1)
            keep = ~same_leaf[pair] | (
                chars[edit_pos] < queries.letters[query_pos[edit_pos]]
            )
            is_match[pair] = (
                is_single_edit & keep & ((first < lengths[pair] // 2) == half)
            )
        return is_match


def balance_letter_groups(words: DataFrame, n_groups: int) -> dict[int, int]:
    """Map frequent letters' code points to groups with roughly equal total frequency."""
    letters = (
        words.select(F.explode(F.split("id", "")).alias("letter"))
        .groupBy("letter")
        .count()
    )
    loads, groups = [0] * n_groups, {}
    for letter, count in letters.orderBy(F.desc("count"), "letter").take(
        BALANCED_LETTERS
    ):
        least_loaded = groups[ord(letter)] = loads.index(min(loads))
        loads[least_loaded] += count
    return groups


def find_single_edit_pairs(
    words: DataFrame, n_groups: int = N_GROUPS, shard_words: int = WORDS_PER_SHARD
) -> DataFrame:
    """Return one ``(word, other)`` row per unordered pair of words at edit distance 1.

    An edit inserts, deletes or substitutes one code point. Subtries below the first few levels are
    hash-partitioned into shards of about ``shard_words`` words, and each word queries only the
    shards within its edit budget at those levels. Oversized shards are split into blocks. Neither
    ``n_groups`` nor ``shard_words`` affects the result.

    Null and empty words are ignored, repeated words are deduplicated, and there is no length limit.
    Only the ``word`` column is read. Empty input returns no pairs.
    """
    if n_groups < 1 or shard_words < 1:
        raise ValueError("n_groups and shard_words must be at least 1")
    require_checkpoint_dir(words.sparkSession)
    words = words.select(F.make_valid_utf8("word").alias("id")).filter(
        F.col("id") != ""
    )
    words = words.distinct().checkpoint()
    groups = balance_letter_groups(words, n_groups)
    n_shards = max(math.ceil(words.count() / shard_words), 1)
    # The branching factor is about three, and each shard should get several subtries.
    depth = min(math.ceil(math.log(n_shards, 3)) + 1, n_groups)

    # The first delta is zero. The others decrement one count and optionally increment a later one.
    unit = np.eye(depth + 1, depth, dtype=np.int64)
    decrement_idx, increment_idx = np.triu_indices(depth + 1, 1)
    deltas = np.vstack([unit[-1], unit[increment_idx] - unit[decrement_idx]])
    weights = np.cumprod(np.full(depth, HASH_MULTIPLIER))

    def assign_shards(df: DataFrame, deltas: np.ndarray) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                paths = (
                    EncodedWords(batch["id"], groups, n_groups).counts[:, None, :depth]
                    + deltas
                )
                hashes = (paths.astype(np.uint64) @ weights >> np.uint64(32)).astype(
                    np.int64
                )
                shards = np.sort(
                    np.where(paths.min(axis=2) < 0, -1, hashes % n_shards), axis=1
                )
                row, column = np.nonzero(np.diff(shards, axis=1, prepend=-1))
                yield pa.record_batch(
                    {"shard": shards[row, column], "id": batch["id"].take(row)}
                )

        return df.mapInArrow(process_partition, "shard long, id string")

    def find_pairs(queries: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        trie = FrequencyTrie(EncodedWords(targets["id"], groups, n_groups))
        for query, word in trie.near(EncodedWords(queries["id"], groups, n_groups)):
            yield pa.table(
                {"word": queries["id"].take(query), "other": targets["id"].take(word)}
            )

    queries = assign_shards(words, deltas)
    targets = assign_shards(words, deltas[:1])
    return map_with_targets(
        queries, targets, find_pairs, "word string, other string", ["shard"]
    )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of Latin-1 letters in ``text``.

    Only A-Z are lowercased, and texts are never truncated. Null and empty texts produce no rows,
    duplicate rows produce duplicate words, and other columns are ignored.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokens = F.regexp_extract_all(
        text, F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    return docs.select("doc_id", F.explode(tokens).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
) -> DataFrame:
    """Aggregate one row per ``word`` occurrence into ``(word, form, root, n, n_near, form_n)``.

    Only words with at least ``min_length`` code points and ``n >= min_count`` occurrences are
    included. ``n_near`` counts a word's neighbors at edit distance 1. ``form`` is the most frequent
    neighbor (ties go to the first in code point order), provided its count satisfies
    ``form_n >= min_ratio * n``; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of
    the chain of ``form`` links, or the word itself if it has no ``form``.

    Null words are ignored and other columns are not read. Empty input returns no rows.
    """
    if min_length < 1 or min_count < 1 or min_ratio <= 1:
        raise ValueError("need min_length >= 1, min_count >= 1 and min_ratio > 1")
    require_checkpoint_dir(occurrences.sparkSession)
    counts = (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter((F.col("n") >= min_count) & (F.length("word") >= min_length))
        .checkpoint()
    )

    # Neighbor counts are bounded by word length and alphabet size, so there are no hot keys.
    reversed_pair = F.struct(F.col("other").alias("word"), F.col("word").alias("other"))
    neighbor_stats = (
        find_single_edit_pairs(counts)
        .select(F.inline(F.array(F.struct("word", "other"), reversed_pair)))
        .join(counts.toDF("other", "other_n"), "other")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("top"),
        )
    )
    top_count = -F.col("top.minus_n")
    has_form = top_count >= min_ratio * F.col("n")
    words = (
        counts.join(neighbor_stats, "word", "left")
        .select(
            "word",
            F.when(has_form, F.col("top.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, top_count).alias("form_n"),
        )
        .checkpoint()
    )

    return words.join(_propagate_roots(words), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _propagate_roots(words: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a ``form``.

    Roots propagate from form to word one hop per iteration, since a join on the root could be
    skewed. A form is always more frequent than its variants, so there are no cycles and every
    iteration resolves at least one word.
    """
    variants = words.filter(F.col("form").isNotNull()).select("word", "form")
    frontier = words.filter(F.col("form").isNull()).select(
        "word", F.col("word").alias("root")
    )
    roots = frontier.limit(0)
    n_remaining = variants.count()
    while n_remaining:
        propagated = variants.join(frontier.toDF("form", "root"), "form").select(
            "word", "root"
        )
        frontier, n_resolved = checkpoint_and_count(propagated)
        roots = roots.union(frontier)
        n_remaining = n_remaining - n_resolved
    return roots


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Return the documents' frequent long words, each with its likely canonical spelling."""
    occurrences = extract_words(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_length
    )
    return group_spellings(occurrences, min_length)
