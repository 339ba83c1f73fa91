"""Remove long passages duplicated from earlier documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the text is sharded by content.
A window's *anchor* is its minimizer (the smallest hash of its word n-grams), and consecutive
windows with the same anchor form a *passage*. Identical windows have the same anchor, so a passage
only needs comparing with passages that share its anchor, and is skipped if no other document has
that anchor. Passages with the same 128-bit digest are assumed identical and searched once.
Otherwise hashes only control partitioning; backward search on the words determines what is removed.
"""

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyspan.functions.batches import rebatch_by_key
from tallyspan.sources.folders import require_checkpoint_dir

WINDOW_WORDS = 50
PASSAGES_PER_SHARD = 4096
OUTPUT_ROWS = 50_000
N_SALTS = 64
BLOCK_SIZE = 16
HASH_BASE = 0x5851F42D4C957F2D
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
OCCURRENCE_SCHEMA = pa.schema(
    {
        "key": KEY_TYPE,
        "offset": pa.int32(),
        "length": pa.int32(),
        "anchor": pa.int64(),
        "digest": pa.binary(),
    }
)
PASSAGE_KEY = ["anchor", "digest", "length"]
REMOVAL_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
    }
)


class WaveletTree:
    """A symbol sequence stored as one packed bit vector per level (wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        symbols = symbols.astype(np.int32)
        for bit in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << bit) > 0
            padded = np.pad(is_one, (0, 64 - len(is_one) % 64))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            end_ranks = np.cumsum(np.bitwise_count(blocks), dtype=np.int32)
            # Store each block's end rank as a base per 512-block superblock plus a 16-bit delta.
            bases = end_ranks[::512].copy()
            deltas = (end_ranks - bases.repeat(512)[: len(blocks)]).astype(np.uint16)
            self.levels.append((blocks, bases, deltas, len(symbols) - end_ranks[-1]))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        symbols = symbols.astype(np.int32)
        positions = positions.astype(np.int32, order="C")
        for bit, (blocks, bases, deltas, n_zeros) in enumerate(self.levels):
            block = (positions >> 6).astype(np.intp)
            offset = (positions & 63).view(np.uint32)
            end_ranks = bases.take(block >> 9) + deltas.take(block)
            ones = end_ranks - np.bitwise_count(blocks.take(block) >> offset)
            zeros = positions - ones
            # Branchless arithmetic is several times faster than np.where on random bits.
            positions = zeros + ((symbols >> bit) & 1) * (n_zeros + ones - zeros)
        return positions


class RangeMinimumTree:
    """A 16-ary tree of block minima over small integers, stored in the smallest dtype that fits."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.min_scalar_type(int(values.max()) + 1))
        self.levels = []
        while not self.levels or len(self.levels[-1]) > 2:
            # A trailing sentinel block of max values stops searches that run past either end.
            padding = (0, BLOCK_SIZE + -len(values) % BLOCK_SIZE)
            padded = np.pad(values, padding, constant_values=np.iinfo(values.dtype).max)
            self.levels.append(padded.reshape(-1, BLOCK_SIZE))
            values = self.levels[-1][:-1].min(axis=1)

    @property
    def values(self) -> np.ndarray:
        return self.levels[0].ravel()

    def nearest_below(
        self, starts: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the nearest index to each start (inclusive) whose value is below the limit.

        ``step`` sets the search direction. If there is no match, the index is past the last value.
        """
        slots = np.arange(BLOCK_SIZE, dtype=np.int8)[::step]
        limits = np.minimum(limits, np.iinfo(self.values.dtype).max).astype(
            self.values.dtype
        )
        result = np.full(len(starts), len(self.values))
        pending = np.arange(len(starts))
        for height, level in enumerate(self.levels):
            block, offset = np.divmod(starts, BLOCK_SIZE)
            is_ahead = step * slots >= step * offset.astype(np.int8)[:, None]
            is_below = (level[block, ::step] < limits[pending, None]) & is_ahead
            first = is_below.argmax(axis=1)
            in_block = is_below[np.arange(len(first)), first]

            done = pending[in_block]
            pos = (block * BLOCK_SIZE + slots[first])[in_block]
            for lower in reversed(self.levels[:height]):
                pos = (
                    pos * BLOCK_SIZE
                    + slots[(lower[pos, ::step] < limits[done, None]).argmax(axis=1)]
                )
            result[done] = pos
            pending = pending[~in_block]
            starts = block[~in_block] + step
        return result


class FMIndex:
    """An FM-index over zero-terminated passages of positive symbols, each tagged with a document.

    Stores the Burrows-Wheeler transform as a wavelet tree, the longest common prefix (LCP) array
    and each suffix's document ID, using about six bytes per word. The text and its suffix array
    are not retained.
    """

    def __init__(self, text: np.ndarray, doc_ids: np.ndarray):
        size = len(text)
        # Sort suffixes by prefix doubling. Each 0 has a unique rank, so no match crosses passages.
        suffixes = np.arange(size)
        tied = np.arange(size)
        prefix_len = 1
        rank = np.where(text == 0, suffixes, size + text)
        while len(tied):
            starts = suffixes[tied]
            keys = rank[starts] * 4 * size + rank.take(starts + prefix_len, mode="wrap")
            order = keys.argsort()
            suffixes[tied] = starts = starts[order]
            is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
            rank[starts] = np.maximum.accumulate(tied * is_boundary[:-1])
            tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
            prefix_len = 2 * prefix_len
        self.transform = WaveletTree(text[suffixes - 1])

        # lcp[i] is the length of the longest common prefix of sorted suffixes i - 1 and i.
        lcp = np.zeros(size + 1, np.int32)
        rows, length = np.arange(1, size), 0
        while len(rows):
            symbols = text[suffixes[rows] + length]
            rows = rows.compress(
                (symbols == text[suffixes[rows - 1] + length]) & (symbols > 0)
            )
            lcp[rows] = length = length + 1
        self.size = size
        self.common = RangeMinimumTree(lcp)
        self.owners = RangeMinimumTree(doc_ids[suffixes])

    def _occurs_before(self, ranges: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        low, high = ranges
        occurs = (low < high) & (self.owners.values.take(low) < doc_ids)
        pending = np.flatnonzero(~occurs & (low + 1 < high))
        occurs[pending] = (
            self.owners.nearest_below(low[pending], doc_ids[pending], 1) < high[pending]
        )
        return occurs

    def _widened(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the match length and bounds of each suffix range's parent LCP interval."""
        lengths = np.maximum(self.common.values[low], self.common.values[high])
        parents = np.stack([lengths, 0 * low, 0 * high + self.size])
        nonzero = np.flatnonzero(lengths)
        parents[1, nonzero] = self.common.nearest_below(
            low[nonzero], lengths[nonzero], -1
        )
        parents[2, nonzero] = self.common.nearest_below(
            high[nonzero], lengths[nonzero], 1
        )
        return parents

    def matching_statistics(
        self, text: np.ndarray, doc_ids: np.ndarray, min_length: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier document, starting at each symbol.

        ``text`` contains zero-terminated passages, and ``doc_ids`` has one entry per passage. All
        passages are processed in one vectorized backward search. A match that cannot be extended to
        the left is shortened on the right until its range grows (Ohlebusch et al., 2010). Once no
        remaining match in a passage can reach ``min_length``, its remaining positions stay 0.
        """
        match_lengths = np.zeros(len(text), np.int32)
        pos = np.flatnonzero(text == 0) - 1
        n_left = np.diff(pos, prepend=-2) - 1
        states = np.array([pos, n_left, doc_ids, 0 * pos, 0 * pos, 0 * pos + self.size])
        while states.size:
            _, n_left, _, lengths, _, _ = states
            states = states.compress(
                (n_left > 0) & (n_left + lengths >= min_length), axis=1
            )
            pos, n_left, doc_ids, lengths, low, high = states
            extended = self.transform.sorted_position(text.take(pos), states[4:])
            found = self._occurs_before(extended, doc_ids)
            advance = found | (lengths == 0)

            unmatched = np.flatnonzero(~found)
            parents = self._widened(low[unmatched], high[unmatched])
            states[3], states[4:] = lengths + 1, extended
            states[3:, unmatched] = parents
            match_lengths[pos] = states[3] * found
            states[:2] -= advance
        return match_lengths


def extract_anchored_passages(words: list[bytes], window: int) -> np.ndarray:
    """Split words into passages, returning one ``(anchor, variant, start, end)`` column for each.

    Every window belongs to exactly one passage. ``variant`` is a short hash of the passage,
    sufficient for approximate distinct counts.
    """
    if len(words) < window:
        return np.empty((4, 0), np.int64)
    ngram_size = max(window // 3, 1)
    n_ngrams = window - ngram_size + 1
    word_hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    ngram_hashes = np.correlate(word_hashes, np.full(ngram_size, HASH_BASE).cumprod())
    anchors, covered = ngram_hashes, 1
    while covered < n_ngrams:
        step = min(covered, n_ngrams - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered += step

    # In periodic text an anchor can repeat indefinitely, so split runs every n_ngrams windows.
    positions = np.arange(len(anchors))
    run_starts = positions.copy()
    run_starts[1:][anchors[1:] == anchors[:-1]] = 0
    starts = positions[(positions - np.maximum.accumulate(run_starts)) % n_ngrams == 0]
    ends = np.concatenate([starts[1:], [len(anchors)]]) + window - 1
    squares = ngram_hashes * ngram_hashes
    prefix_sums = squares.cumsum()
    variants = (
        prefix_sums[ends - ngram_size] - prefix_sums[starts] + squares[starts]
    ) >> 40
    return np.array([anchors[starts], variants, starts, ends])


def find_shared_anchors(
    keyed_docs: DataFrame, window: int, max_variants: int
) -> DataFrame:
    """Return the anchors that each ``(key, doc)`` row shares with another document.

    Hot anchors, with more than ``max_variants`` distinct passages, are listed in ``crowded``. The
    rest are listed in ``shared``.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            per_doc = [
                extract_anchored_passages(text.split(), window)
                for text in batch["text"].to_pylist()
            ]
            rows = np.repeat(
                np.arange(len(per_doc)), [passages.shape[1] for passages in per_doc]
            )
            anchors, variants, _, _ = np.hstack(per_doc)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "anchor": anchors,
                    "variant": variants.astype(np.int32),
                }
            )

    occurrences = (
        keyed_docs.select("key", F.col("doc.text").cast("binary").alias("text"))
        .where(F.col("key.doc_id").isNotNull() & F.col("text").isNotNull())
        .mapInArrow(
            extract_anchors,
            "key struct<doc_id: long, text_hash: long>, anchor long, variant int",
        )
        .checkpoint()
        .withColumn("salt", F.pmod(F.hash("key"), F.lit(N_SALTS)))
    )
    # Salt the join to avoid skew, replicating each anchor to the salts in which it occurs.
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt"))
    salts = F.filter(
        F.lit(list(range(N_SALTS))), lambda salt: F.getbit("salts", salt) == 1
    )
    anchors = (
        occurrences.groupBy("anchor", "variant")
        .agg(
            F.min("key.doc_id").alias("first"),
            F.max("key.doc_id").alias("last"),
            F.bit_or(salt_bit).alias("salts"),
        )
        .groupBy("anchor")
        .agg(
            (F.min("first") < F.max("last")).alias("is_shared"),
            (F.count("*") > max_variants).alias("is_crowded"),
            F.bit_or("salts").alias("salts"),
        )
        .where(F.col("is_shared"))
        .select("anchor", "is_crowded", F.explode(salts).alias("salt"))
    )
    return (
        occurrences.join(anchors, ["anchor", "salt"])
        .groupBy("key")
        .agg(
            F.collect_set(F.when(~F.col("is_crowded"), F.col("anchor"))).alias(
                "shared"
            ),
            F.collect_set(F.when(F.col("is_crowded"), F.col("anchor"))).alias(
                "crowded"
            ),
        )
    )


def search_shard(shard: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Index distinct passages by their ``first`` document and find matches in earlier documents.

    Each passage is queried once for its ``first`` document and, if different, once for its ``last``
    document. The latter result applies to every document except the first. A passage's windows
    overlap, so its matches of at least ``window`` words form a single interval.
    """
    words = pc.split_pattern(shard["passage"].combine_chunks(), " ")
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    symbols = (
        words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    text = np.insert(symbols, np.cumsum(sizes), 0)
    passage_idx = np.repeat(np.arange(len(shard)), sizes + 1)
    word_offsets = (
        np.arange(len(text)) - (np.cumsum(sizes + 1) - sizes - 1)[passage_idx]
    )

    doc_ids, ranks = np.unique([shard["first"], shard["last"]], return_inverse=True)
    first, last = ranks.reshape(2, -1).astype(np.min_scalar_type(len(doc_ids)))
    index = FMIndex(text, first[passage_idx])

    for is_first, doc_ranks, mask in [
        (True, first, first <= last),
        (False, last, first < last),
    ]:
        query_pos = np.flatnonzero(mask[passage_idx])
        lengths = index.matching_statistics(text[query_pos], doc_ranks[mask], window)
        match_pos = query_pos[lengths >= window]
        lengths = lengths[lengths >= window]
        passages, first_match = np.unique(passage_idx[match_pos], return_index=True)
        yield pa.record_batch(
            {
                **{
                    name: shard[name].combine_chunks().take(passages)
                    for name in PASSAGE_KEY
                },
                "first": doc_ids[first[passages]],
                "salts": shard["salts"].to_numpy()[passages],
                "is_first": np.full(len(passages), is_first),
                "start": word_offsets[match_pos[first_match]],
                "end": np.maximum.reduceat(
                    word_offsets[match_pos] + lengths, first_match
                ),
            }
        )


def find_repeated_spans(
    keyed_docs: DataFrame, window: int, shard_size: int
) -> DataFrame:
    """Map ``(key, doc)`` rows to ``(key, spans)``, the word ranges found in earlier documents."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            texts = batch["doc"].field("text").cast(pa.large_binary())
            for record, text in zip(
                batch.drop_columns("doc").to_pylist(), texts.to_pylist()
            ):
                words = text.split()
                shared = set(record["shared"])
                hot = set(record["crowded"])
                for anchor, _, start, end in extract_anchored_passages(
                    words, window
                ).T.tolist():
                    length = end - start
                    if anchor in hot:
                        # A hot anchor would overflow a shard, so partition its windows separately.
                        anchor, length = None, window
                    elif anchor not in shared:
                        continue
                    for offset in range(start, end - length + 1):
                        digest = xxhash.xxh3_128_digest(
                            b" ".join(words[offset : offset + length])
                        )
                        rows.append((record["key"], offset, length, anchor, digest))
                    if len(rows) >= OUTPUT_ROWS:
                        yield pa.record_batch(
                            list(zip(*rows)), schema=OCCURRENCE_SCHEMA
                        )
                        rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=OCCURRENCE_SCHEMA)

    def add_passage_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["doc"].field("text").cast(pa.large_binary()).to_pylist()
            slices = pa.RecordBatch.from_struct_array(batch["cuts"].flatten())
            bounds = zip(slices["offset"].to_pylist(), slices["length"].to_pylist())
            passages = [
                b" ".join(words[offset : offset + length])
                for words, n in zip(
                    map(bytes.split, texts), batch["cuts"].value_lengths().tolist()
                )
                for offset, length in islice(bounds, n)
            ]
            yield slices.append_column("passage", pa.array(passages, pa.binary()))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", shard_size):
            yield from search_shard(shard, window)

    anchors = find_shared_anchors(keyed_docs, window, shard_size).checkpoint()
    # Windows split from a hot anchor are anchored by their digest's hash. The null filters drop no
    # rows: the final join would otherwise infer them on its branch only, and Spark computes the
    # occurrences just once only if both branches have the same plan.
    fallback_anchor = F.xxhash64("digest")
    occurrences = (
        keyed_docs.join(anchors, "key")
        .mapInArrow(extract_occurrences, from_arrow_schema(OCCURRENCE_SCHEMA))
        .withColumn("anchor", F.coalesce("anchor", fallback_anchor))
        .withColumn("salt", F.hash("key").bitwiseAND(N_SALTS - 1))
        .where(F.col("digest").isNotNull() & F.col("length").isNotNull())
        .where(F.col("key").isNotNull() & F.col("key.doc_id").isNotNull())
        .repartition(*PASSAGE_KEY, "salt")
    )

    # Deduplicate passages so that only the first occurrence's text is shuffled and indexed.
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt"))
    salts = F.filter(
        F.lit(list(range(N_SALTS))), lambda salt: F.getbit("salts", salt) == 1
    )
    slice_struct = F.struct(
        "anchor", "digest", "first", "last", "salts", "origin.offset", "length"
    )
    slices = (
        occurrences.groupBy(*PASSAGE_KEY)
        .agg(
            F.min(F.struct("key", "offset")).alias("origin"),
            F.max("key.doc_id").alias("last"),
            F.bit_or(salt_bit).alias("salts"),
        )
        .withColumn("first", F.col("origin.key.doc_id"))
        .where((F.col("anchor") != fallback_anchor) | (F.col("first") < F.col("last")))
        .groupBy(F.col("origin.key").alias("key"))
        .agg(F.collect_list(slice_struct).alias("cuts"))
    )
    matches = (
        keyed_docs.join(slices, "key")
        .mapInArrow(
            add_passage_text,
            slices.select(F.inline("cuts"), F.lit(b"").alias("passage")).schema,
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            search_shards,
            "anchor long, digest binary, length int, first long, salts long, is_first boolean,"
            " start long, end long",
        )
        .withColumn("salt", F.explode(salts))
    )
    span = F.struct(
        *[(F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")]
    )
    return (
        occurrences.join(matches, [*PASSAGE_KEY, "salt"])
        .where(F.col("is_first") == (F.col("key.doc_id") == F.col("first")))
        .groupBy("key")
        .agg(F.collect_set(span).alias("spans"))
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_size: int = PASSAGES_PER_SHARD
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs under a lower ``doc_id``.

    Windows are matched against the original input, so the earliest document keeps a passage and
    repeats within a single document are preserved. Words are removed with their trailing
    whitespace; the rest of the text is unchanged. Adds ``n_words``, ``n_removed`` and ``spans``
    (the removed word ranges). Each index contains at most about ``2 * shard_size`` passages,
    regardless of how often a passage or its variants occur.

    Null, empty and short texts are unchanged. Rows with a null ID are kept but excluded from
    matching. Rows with the same ID are not deduplicated against each other, and duplicate rows get
    the same result. Texts of any length are searched in full. Existing columns with the added
    names are overwritten. Empty input returns no rows.
    """
    if window < 1 or not 1 <= shard_size <= 1 << 20:
        raise ValueError(
            "window must be at least 1, and shard_passages between 1 and 2 ** 20"
        )
    require_checkpoint_dir(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(REMOVAL_TYPE))
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for text, raw_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            n_words, spans = len((text or b"").split()), []
            for span in raw_spans or []:
                if spans and span["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                else:
                    spans.append(span)
            if spans:
                is_space = IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
                word_starts = np.append(
                    np.flatnonzero(is_space[:-1] > is_space[1:]), len(text)
                )
                bounds = [
                    0,
                    *(word_starts[idx] for span in spans for idx in span.values()),
                    None,
                ]
                text = b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            results.append(
                (text, n_words, sum(s["end"] - s["start"] for s in spans), spans)
            )
        return pa.array(results, REMOVAL_TYPE)

    # Every join uses the same two document columns, so Spark shuffles the documents only once.
    doc_id = F.col("doc_id").cast("long")
    key = F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    keyed_docs = docs.drop("n_words", "n_removed", "spans").select(
        key.alias("key"), F.struct("*").alias("doc")
    )
    spans = find_repeated_spans(keyed_docs, window, shard_size)
    removal = remove_spans(F.col("doc.text").cast("binary"), F.sort_array("spans"))
    return (
        keyed_docs.join(spans, "key", "left")
        .select("doc", F.inline(F.array(removal)))
        .withColumn("doc", F.col("doc").withField("text", F.col("text").cast("string")))
        .select("doc.*", "n_words", "n_removed", "spans")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of its remaining words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    # The lookahead skips single spaces, which make up most separators and need no replacement.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"(?! \S)\s+", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256)
    deduplicated = remove_repeated_passages(docs)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
