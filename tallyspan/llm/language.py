"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's training sample. The
number of phrases, times the bits needed to encode a reference to one, estimates the cross-entropy
between the two. The predicted language is the one that encodes the text in the fewest bits.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.llm.automata import SuffixAutomaton

UNDETERMINED = "und"
PHRASE_LENGTH_BITS = 8

# Up to this many texts, a plain loop is faster than vectorized operations.
SMALL_BATCH_THRESHOLD = 64


class LanguageModel(NamedTuple):
    """The suffix automaton of a language's sample, as int32 triples (state, byte, next state)."""

    lang: str
    sample_bytes: int
    moves: bytes


def normalize_text(text: Column) -> Column:
    """Lowercase the text, collapse each run of non-letters to one space, and encode as UTF-8."""
    # The lookahead skips single spaces, which make up most runs and need no replacement.
    return F.lower(F.regexp_replace(text, r"(?! \p{L})[^\p{L}\p{M}]+", " ")).cast(
        "binary"
    )


def train_language_models(
    docs: DataFrame,
    rows_per_language: int = 256,
    bytes_per_language: int = 2**18,
    max_bytes: int = 2**23,
) -> list[LanguageModel]:
    """Build a suffix automaton for each ``lang`` from a bounded random sample of whole texts.

    Up to ``rows_per_language`` rows are sampled, and each is included untruncated if it still fits
    in ``bytes_per_language``. That limit is lowered if all languages together would exceed
    ``max_bytes``. An automaton has at most three transitions per byte, so the model is at most 36
    times the size of its sample: by default, 9.4 MB per language and 302 MB in total.

    Rows with a null language, no letters, or a text over the per-language limit are skipped; if no
    rows remain, the result is empty. Duplicate texts count once, and only the ``lang`` and ``text``
    columns are read.
    """
    if min(rows_per_language, bytes_per_language, max_bytes) < 1:
        raise ValueError("the bounds of the sample must be at least 1")
    labelled = docs.filter(F.col("lang").isNotNull())
    n_languages = labelled.select("lang").distinct().count()
    byte_limit = min(bytes_per_language, max_bytes // max(n_languages, 1))

    # Hash texts into slots and keep the smallest hash per slot. This prevents a large language
    # from becoming a hot key and deduplicates the texts.
    sampled = (
        labelled.filter(
            (F.octet_length("text") <= byte_limit) & F.col("text").rlike(r"\p{L}")
        )
        .select("lang", "text", F.xxhash64("text").alias("draw"))
        .groupBy("lang", F.pmod("draw", F.lit(rows_per_language)).alias("slot"))
        .agg(F.min_by("text", "draw").alias("text"))
        .select(
            "lang",
            "slot",
            F.octet_length("text").alias("size"),
            normalize_text(F.col("text")),
        )
        .toDF("lang", "slot", "size", "letters")
    )

    def build_automaton(rows: pa.Table) -> pa.Table:
        texts, remaining_bytes = [], byte_limit
        for row in rows.sort_by("slot").to_pylist():
            if row["size"] <= remaining_bytes:
                texts.append(row["letters"])
                remaining_bytes -= row["size"]
        transitions = (
            (state, byte, target)
            for state, targets in enumerate(SuffixAutomaton(texts).moves)
            for byte, target in targets.items()
        )
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "sample_bytes": [sum(map(len, texts))],
                "moves": [np.fromiter(transitions, ("<i4", 3)).tobytes()],
            }
        )

    automata = sampled.groupBy("lang").applyInArrow(
        build_automaton, "lang string, sample_bytes long, moves binary"
    )
    return sorted(LanguageModel(*row) for row in automata.collect())


def count_phrases(
    model: LanguageModel, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Parse each text in full and return its phrase count and unseen byte count.

    An unseen byte is absent from the training sample and belongs to no phrase. Parsing is
    vectorized across texts, one byte per step.
    """
    state, byte, target = np.frombuffer(model.moves, "<i4").reshape(-1, 3).T
    # All unseen bytes map to symbol 0.
    alphabet = np.unique(byte)
    symbols = np.zeros(256, np.uint8)
    symbols[alphabet] = np.arange(len(alphabet)) + 1
    n_symbols = len(alphabet) + 1

    # A transition table entry is twice the next state's row offset, plus one if the byte starts a
    # phrase. Missing transitions fall back to those of the start state.
    entries = 2 * n_symbols * target
    start_row = np.zeros(n_symbols, np.int32)
    start_row[symbols[byte[state == 0]]] = entries[state == 0] + 1
    table = np.tile(start_row, target.max(initial=0) + 1)
    table[(state * n_symbols + symbols[byte])[state > 0]] = entries[state > 0]

    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    encoded = [texts[i].translate(symbols.tobytes()) for i in order]
    lengths = np.array([len(text) for text in encoded], np.int64)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    starts = np.cumsum(lengths) - lengths
    current_entries, n_phrases = np.zeros((2, len(texts)), np.int32)
    n_steps = (
        lengths[SMALL_BATCH_THRESHOLD] if len(texts) > SMALL_BATCH_THRESHOLD else 0
    )
    for step, n in enumerate(np.searchsorted(-lengths, -np.arange(n_steps)).tolist()):
        current_entries[:n] = table.take(
            (current_entries[:n] >> 1) + data[step:].take(starts[:n])
        )
        n_phrases[:n] += current_entries[:n] & 1

    transitions = memoryview(table)
    for i, text in enumerate(encoded[:SMALL_BATCH_THRESHOLD]):
        entry, count = int(current_entries[i]), 0
        for symbol in text[n_steps:]:
            entry = transitions[(entry >> 1) + symbol]
            count += entry & 1
        n_phrases[i] += count
    n_unseen = np.array([text.count(0) for text in encoded], np.int64)
    return n_phrases[np.argsort(order)], n_unseen[np.argsort(order)]


def identify_languages(
    docs: DataFrame, language_models: Sequence[LanguageModel]
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` using the untruncated ``text``, without a shuffle.

    The score is the fraction of bits the best language saves over the runner-up, or 1 if there is
    only one model. A tie scores 0 and resolves to the language that sorts first.

    Rows are classified independently, regardless of id. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if there are no models. Empty input produces empty
    output.
    """
    language_models = sorted(language_models)
    if not language_models:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    models_bc = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in language_models]
    )

    @F.arrow_udf("lang_pred string, score double")
    def cross_parse(column: pa.Array) -> pa.Array:
        models = [LanguageModel(*fields) for fields in models_bc.value]
        texts = column.to_pylist()
        # A larger sample gives longer phrases, but each reference costs more bits. An unseen byte
        # costs the same in every model; otherwise a tiny sample would score best on all unfamiliar
        # text.
        phrase_bits = [
            math.log2(model.sample_bytes) + PHRASE_LENGTH_BITS for model in models
        ]

        # The last row stays infinite and acts as the runner-up when there is only one model.
        bits = np.full((len(models) + 1, len(texts)), np.inf)
        for row, model in enumerate(models):
            n_phrases, n_unseen = count_phrases(model, texts)
            bits[row] = n_phrases * phrase_bits[row] + n_unseen * max(phrase_bits)

        best, runner_up = np.sort(bits, axis=0)[:2]
        labels = np.array([model.lang for model in models], dtype=object)
        predicted_labels = np.where(best > 0, labels[bits.argmin(axis=0)], UNDETERMINED)
        scores = np.where(best > 0, 1 - best / np.maximum(runner_up, 1), 0.0)
        return pa.StructArray.from_arrays(
            [predicted_labels, scores], ["lang_pred", "score"]
        )

    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).otherwise("")
    prediction = cross_parse(normalize_text(text))
    return docs.drop("lang_pred", "score").select("*", F.inline(F.array(prediction)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds; ``held_out`` flags the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)

    models = train_language_models(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
