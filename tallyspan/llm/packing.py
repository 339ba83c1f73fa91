"""Pack documents into training sequences by concatenating their tokens and splitting the stream.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, so Spark can
slice and checksum them without unpacking. Decode them with ``numpy.frombuffer(ids, "<u4")``.
"""

import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspan.sources.folders import require_checkpoint_dir

SEQUENCE_LENGTH = 4096
END_ID = 2
ID_BYTES = 4

LATIN_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
PUNCTUATION = '.,;:!?")#$%&*'
PLAIN_WORD_PATTERN = f"^(?P<letters>[{LATIN_LETTERS}]+)(?P<marks>[{PUNCTUATION}]*)$"


def encode_distinct(texts: pa.Array, encode_fn: Callable[[str], list[int]]) -> pa.Array:
    """Return the packed token ids of each text, calling ``encode_fn`` once per distinct text."""
    dict_array = texts.dictionary_encode()
    token_ids = map(encode_fn, dict_array.dictionary.to_numpy(zero_copy_only=False))
    packed_ids = [struct.pack(f"<{len(ids)}I", *ids) for ids in token_ids]
    return pa.array(packed_ids, pa.binary()).take(dict_array.indices)


class Encoder:
    """Encodes text columns as packed token ids.

    Normalisation and pre-tokenization dominate the cost of tokenizing a single word. A word of
    Latin letters needs no splitting, so it is normalised with a per-character lookup table and
    passed directly to the tokenizer's model. This fast path is enabled only if it produces the
    same ids as the full tokenizer on a set of probe strings.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.spelling = {}
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return
        for letter in LATIN_LETTERS:
            normalised = tokenizer.normalizer.normalize_str(letter)
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            self.spelling[ord(letter)] = "".join(
                pre_token for pre_token, _ in pre_tokens
            )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [
                *LATIN_LETTERS,
                LATIN_LETTERS,
                *(f"Word{m}." for m in PUNCTUATION),
                *added_tokens,
            ]
        )
        if self.by_word(probes) != self.whole(probes):
            self.spelling = {}

    def whole(self, texts: pa.Array) -> pa.Array:
        encode = self.tokenizer.encode
        return encode_distinct(
            texts, lambda text: encode(text, add_special_tokens=False).ids
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        offsets = word_lists.offsets
        dict_array = word_lists.flatten().dictionary_encode()
        del word_lists
        ids = self._words(dict_array.dictionary).take(dict_array.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")

    def _words(self, words: pa.Array) -> pa.Array:
        if not self.spelling:
            return self.whole(words)
        letters, punctuation = pc.extract_regex(words, PLAIN_WORD_PATTERN).flatten()
        prefix_ids = encode_distinct(
            pc.utf8_lower(letters).fill_null(""),
            lambda word: [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ],
        )
        return pc.binary_join_element_wise(
            prefix_ids, self.whole(pc.coalesce(punctuation, words)), b""
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id, text``) into sequences, one row per document segment.

    The output columns are ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence) and ``doc_offset``
    (the document's offset in the global token stream). Every sequence except the last is full.

    The first pass encodes each partition and counts its tokens. Prefix sums of those counts give
    each partition's offset in the global stream, which the second pass splits into sequences.
    Documents stay in partition order, and no tokens are shuffled. ``tokenizer_path`` is read only
    on the driver. If the tokenizer discards whitespace, set ``by_word`` to encode each distinct
    word once per batch.

    Every document ends with ``end_id``, so null or empty text encodes to just that token. Rows
    with null or duplicate ids are packed normally and can be distinguished by ``doc_offset``. A
    very long text spans as many sequences as needed. Other columns are ignored, and empty input
    produces no segments.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    spark = docs.sparkSession
    require_checkpoint_dir(spark)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Tokenizer.from_str(tokenizer_broadcast.value))
        encode = encoder.by_word if by_word else encoder.whole
        end_id_bytes = struct.pack("<I", end_id)
        batch_offset = 0
        for batch in batches:
            ids = pc.binary_join_element_wise(
                encode(batch["text"].cast(pa.string())), end_id_bytes, b""
            )
            n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
            yield pa.record_batch(
                {
                    "part": pa.repeat(TaskContext.get().partitionId(), len(batch)),
                    "doc_id": batch["doc_id"],
                    "offset_in_part": batch_offset + np.cumsum(n_tokens) - n_tokens,
                    "doc_tokens": n_tokens,
                    "ids": ids,
                }
            )
            batch_offset += n_tokens.sum()

    # Both passes read this checkpoint, so they see the same partitions even if a task is retried.
    encoded_docs = (
        docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        )
        .mapInArrow(
            encode_partition,
            "part long, doc_id long, offset_in_part long, doc_tokens long, ids binary",
        )
        .checkpoint()
    )

    # There is only one row per partition, so the global window and the broadcast stay small.
    partition_end = F.sum("n_tokens").over(Window.orderBy("part"))
    partition_offsets = (
        encoded_docs.groupBy("part")
        .agg(F.sum("doc_tokens").alias("n_tokens"))
        .select("part", (partition_end - F.col("n_tokens")).alias("part_start"))
    )

    doc_start = F.col("part_start") + F.col("offset_in_part")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        F.floor(doc_start / sequence_length), F.floor((doc_end - 1) / sequence_length)
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    ids = F.substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return (
        encoded_docs.join(F.broadcast(partition_offsets), "part")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            doc_start.alias("doc_offset"),
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's segments into ``(sequence_id, n_tokens, ids, boundaries)``.

    ``boundaries`` lists ``(offset, length, doc_id, start)`` in order, for attention masks. A short
    sequence is padded to ``sequence_length`` unless its length is a power of two. Empty input
    produces no sequences.
    """
    boundary = F.struct("offset", "length", "doc_id", "start")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"].alias("parts"),
        F.sort_array(F.collect_list(boundary)).alias("boundaries"),
    )
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
        sequence_length
    )
    concatenated_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        (padded_length * ID_BYTES).cast("int"),
        F.lit(struct.pack("<I", pad_id)),
    )
    return sequences.select(
        "sequence_id", "n_tokens", padded_ids.alias("ids"), "boundaries"
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the end-of-word BPE vocabulary and add an ``ids_crc32`` per segment.

    ``tokenizer_dir`` holds the vocabulary and defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    segments = pack_documents(
        docs, os.path.join(vocab_dir, "word_bpe_49k.json"), by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        *[checksum if name == "ids" else name for name in segments.columns], "ids"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document segment in packed sequences of 4,096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_with_checksums(docs, tokenizer_dir).drop("ids")
