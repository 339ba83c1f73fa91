"""Bin-pack whole documents into sequences with the sum-of-squares algorithm (Csirik et al., 2006).

Unlike concatenation, this splits a document only if it is longer than a sequence. Each piece is
placed to minimize the sum, over all gap sizes, of the squared number of open sequences with that
gap (remaining capacity). This keeps every gap size available, so most sequences end up exactly
full.

Token ids are little-endian unsigned 32-bit integers in a binary column, as in ``packing``, whose
``assemble_sequences`` also concatenates these pieces.
"""

import json
import math
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspan.functions.batches import rebatch_by_key
from tallyspan.llm.packing import ID_BYTES, LATIN_LETTERS
from tallyspan.sources.folders import require_checkpoint_dir

SEQUENCE_LENGTH = 2048
END_ID = 0
PIECES_PER_BUCKET = 8192

# Bytes of text a task encodes at once, and the number of encoded words it caches.
SLICE_BYTES = 4 << 20
WORD_CACHE_SIZE = 600_000

PLAIN_WORD_PATTERN = re.compile(f" ?[{LATIN_LETTERS}]+")
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
IS_PUNCTUATION = np.array([byte in b".,;:!?\n" for byte in range(256)])

# UTF-8 lead byte of the letters from U+00C0 to U+00FF. The non-letters U+00D7 and U+00F7 share it
# and are identified by their continuation bytes.
ACCENT_LEAD_BYTE = 0xC3
NON_LETTER_CONTINUATION_BYTES = (0x97, 0xB7)


class ByteLevelEncoder:
    """Tokenizes text columns, caching the token ids of each distinct word.

    A byte-level tokenizer never merges across the space before a word or the punctuation after it,
    so texts are split at those boundaries and the ids of the segments are concatenated. Texts are
    encoded whole if they contain an added token or the tokenizer is of another type.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, pre_tokenizer = self.tokenizer.model, self.tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        self.may_cut = (
            self.tokenizer.normalizer is None
            and settings.get("type") == "ByteLevel"
            and settings["use_regex"]
            and not settings["add_prefix_space"]
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added = "|".join(re.escape(token.content) for token in added_tokens)
        self.spelling = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in (" " + LATIN_LETTERS if self.may_cut else "")
        }
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        if not self.may_cut:
            return pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        offsets = np.frombuffer(
            texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        offsets = offsets - offsets[0]

        is_split = np.zeros(len(data) + 1, bool)
        is_letter = IS_ASCII_LETTER[data]
        is_split[:-2] = (data[:-1] == ord(" ")) & (
            is_letter[1:] | (data[1:] == ACCENT_LEAD_BYTE)
        )
        is_split[np.maximum(offsets - 1, 0)] = False
        is_letter[1:] |= (data[:-1] == ACCENT_LEAD_BYTE) & ~np.isin(
            data[1:], NON_LETTER_CONTINUATION_BYTES
        )
        is_split[1:-1] |= is_letter[:-1] & IS_PUNCTUATION[data[1:]]
        if self.added:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, self.added)
            ).to_pylist():
                is_split[offsets[row] : offsets[row + 1]] = False
        is_split[offsets] = True

        splits = np.flatnonzero(is_split).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        encoded = segments.dictionary_encode()
        if len(self.known) > WORD_CACHE_SIZE:
            self.known.clear()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            [self.known.get(segment) or self._part(segment) for segment in distinct],
            pa.binary(),
        )
        list_offsets = np.searchsorted(splits, offsets).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(list_offsets, ids.take(encoded.indices)), b""
        )

    def _part(self, segment: str) -> bytes:
        if PLAIN_WORD_PATTERN.fullmatch(segment) and not (
            self.added and re.search(self.added, segment)
        ):
            ids = [
                token.id
                for token in self.model.tokenize(segment.translate(self.spelling))
            ]
            packed = struct.pack(f"<{len(ids)}I", *ids)
        else:
            packed = self._whole(segment)
        if len(segment) < 64:
            self.known[segment] = packed
        return packed

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_and_split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``) into pieces ``(doc_id, piece, start, length, ids)``.

    A document that fits in a sequence is one piece. A longer one, of any length, is split into
    full-length pieces, with the remainder first. ``tokenizer_path`` is read on the driver only.

    ``end_id`` is appended to every document, so a null or empty text yields just that token. Rows
    with null or duplicate ids are processed like any other. Other columns are ignored, and empty
    input produces no pieces.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def split_into_pieces(doc_ids: pa.Array, ids: pa.BinaryArray) -> pa.RecordBatch:
        n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
        n_pieces = -(-n_tokens // sequence_length)
        doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
        piece_idx = np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * sequence_length
        length = np.minimum(end, sequence_length)
        offsets = np.concatenate([[0], np.cumsum(length) * ID_BYTES]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), ids.buffers()[2]]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(tokenizer_bc.value)
        end_token = struct.pack("<I", end_id)
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
            for start, size in zip(
                *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
            ):
                ids = encoder.encode(texts.slice(start, size))
                ids = pc.binary_join_element_wise(ids, end_token, b"")
                yield split_into_pieces(batch["doc_id"].slice(start, size), ids)

    return docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    ).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack pieces in the given order and return their sequence ids. Ties go to the tightest fit."""
    # Moving a sequence from gap g to gap h changes the sum by (2 n[h] + 1) - (2 n[g] - 1). Full and
    # unused sequences are not counted, so their terms are zero.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[[0, capacity]] = remove_cost[capacity] = 0
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    seq_ids = np.empty(len(lengths), np.int64)
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            (add_cost[: capacity + 1 - length] + remove_cost[length:]).argmin()
        )
        if new_gap + length == capacity:
            seq_id, n_sequences = n_sequences, n_sequences + 1
        else:
            seq_id = open_by_gap[new_gap + length].pop()
        seq_ids[i] = seq_id
        open_by_gap[new_gap].append(seq_id)
        for gap in (new_gap, new_gap + length):
            if 0 < gap < capacity:
                count = len(open_by_gap[gap])
                add_cost[gap], remove_cost[gap] = 2 * count + 1, (
                    1 - 2 * count if count else np.inf
                )
    return seq_ids


def pack_bucket(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's zero-based sequence id. ``lengths`` must be in descending order.

    Sum-of-squares is an online algorithm and leaves room for future pieces, so the pieces of
    partially filled sequences are repacked until the number of sequences stops decreasing.
    """
    seq_ids = pack_by_sum_of_squares(lengths, capacity)
    while True:
        is_open = np.bincount(seq_ids, lengths) < capacity
        repack_idx = np.flatnonzero(is_open[seq_ids])
        repacked_ids = pack_by_sum_of_squares(lengths[repack_idx], capacity)
        if repacked_ids.max(initial=-1) + 1 >= is_open.sum():
            return seq_ids
        seq_ids[repack_idx] = len(is_open) + repacked_ids
        seq_ids = np.unique(seq_ids, return_inverse=True)[1]


def assign_pieces_to_sequences(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    lane_pieces: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Add ``sequence_id``, and the ``offset`` in that sequence, to rows with a ``length``.

    Pieces are sorted by length and distributed round-robin to buckets (the ``lane`` column) of
    about ``lane_pieces``, so each bucket has the same length distribution regardless of ids or
    sources. A task packs one bucket at a time, and each bucket wastes about one sequence. Every row
    is shuffled once, with all its columns.

    Duplicate rows are separate pieces, and equal lengths are placed in input order. A null length
    counts as 0 and uses no capacity; a length above ``sequence_length`` is an error. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input produces empty output.
    """
    if sequence_length < 1 or lane_pieces < 1:
        raise ValueError("sequence_length and lane_pieces must be at least 1")
    spark = pieces.sparkSession
    require_checkpoint_dir(spark)
    # Checkpoint to make the row ids stable, so a retried task assigns rows to the same buckets.
    numbered = (
        pieces.drop("sequence_id", "offset")
        .select(
            F.struct("*").alias("row"), F.coalesce("length", F.lit(0)).alias("length")
        )
        .sortWithinPartitions("length")
        .withColumns(
            {"place": F.monotonically_increasing_id(), "part": F.spark_partition_id()}
        )
        .checkpoint()
    )
    n_pieces, shortest, longest = numbered.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if n_pieces and not 0 <= shortest <= longest <= sequence_length:
        raise ValueError(
            f"lengths from {shortest} to {longest} do not fit in {sequence_length}"
        )
    n_buckets = max(math.ceil(n_pieces / lane_pieces), 1)
    n_partitions = min(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in rebatch_by_key(batches, "lane", 1):
            lengths = bucket["length"].to_numpy().astype(np.int64)
            seq_ids = np.zeros(len(bucket), np.int64)
            seq_ids[lengths > 0] = pack_bucket(lengths[lengths > 0], sequence_length)
            order = np.argsort(seq_ids, kind="stable")
            seq_ids = seq_ids[order]
            starts = np.cumsum(lengths[order]) - lengths[order]
            yield from pa.table(
                {
                    "row": bucket["row"].take(order),
                    "sequence_id": seq_ids * n_buckets + bucket["lane"][0].as_py(),
                    "offset": starts - starts[np.searchsorted(seq_ids, seq_ids)],
                }
            ).to_batches()

    schema = (
        numbered.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    first_bucket = F.pmod(F.xxhash64("part"), F.lit(n_buckets))
    return (
        numbered.withColumn(
            "lane", ((F.col("place") + first_bucket) % n_buckets).cast("int")
        )
        .repartitionById(n_partitions, "lane")
        .sortWithinPartitions("lane", F.desc("length"), "place")
        .mapInArrow(pack_partition, schema)
        .select("row.*", "sequence_id", "offset")
    )


def best_fit_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in 2,048-token sequences, with a checksum in place of its ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize_and_split_documents(
        docs, os.path.join(vocab_dir, "byte_bpe_50k.json")
    )
    checksummed = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return assign_pieces_to_sequences(checksummed)
