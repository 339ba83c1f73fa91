"""Test sum-of-squares bin packing against the reference tokenizer and a brute-force check."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyspan.llm import best_fit
from tallyspan.llm.packing import assemble_sequences
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, best_fit.ByteLevelEncoder(tokenizer.to_str())


FRAGMENTS = [*" \n\t.,'!?sdé×ªZ7<\xa0 \x85́中\U0001f600", "  ", "the", "<|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=2)
)
def test_byte_level_encoder_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    encoded = encoder.encode(pa.array(texts)[1:]).to_pylist()
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(n * n for gap, n in Counter(gaps).items() if 0 < gap < 12)

    gaps = []
    for length, bin_id in zip(
        lengths, best_fit.pack_by_sum_of_squares(np.array(lengths, int), 12)
    ):
        gaps += [12] * (12 not in gaps)
        costs = {
            i: (sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]]), gap)
            for i, gap in enumerate(gaps)
            if gap >= length
        }
        assert costs[bin_id] == min(costs.values())
        gaps[bin_id] -= length


def assert_contiguous(placements, sequence_length: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(placements, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert max(end_offsets.values(), default=0) <= sequence_length
    return len(end_offsets)


def test_packs_all_tokens_with_near_optimal_sequence_count(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for row in read_rows(corpus_dir):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            tokens = np.array(ids[max(end - 2048, 0) : end], "<u4")
            expected[
                row["doc_id"], piece, end - len(tokens), len(tokens), zlib.crc32(tokens)
            ] += 1

    placements = best_fit.best_fit_pieces(spark, corpus_dir).collect()
    assert Counter(tuple(row[:5]) for row in placements) == expected
    min_sequences = math.ceil(sum(row.length for row in placements) / 2048)
    assert assert_contiguous(placements, 2048) <= 1.01 * min_sequences + 1


def test_lanes_are_balanced_and_tightly_packed_with_skewed_doc_ids(spark):
    lengths = np.random.default_rng(1).geometric(0.03, 6000) % 100 + 1
    rows = [(i if i % 3 == 0 else 7, int(length)) for i, length in enumerate(lengths)]
    pieces_df = spark.createDataFrame(
        [*rows, (None, None), (1, 0)], "doc_id long, length long"
    )
    placements = best_fit.assign_pieces_to_sequences(
        pieces_df, 100, lane_pieces=1001
    ).collect()
    assert len(placements) == 6002
    assert assert_contiguous(placements, 100) <= lengths.sum() / 100 + 2 * 6
    lane_sizes = Counter(row.sequence_id % 6 for row in placements)
    assert max(lane_sizes.values()) - min(lane_sizes.values()) <= 16


def test_packing_preserves_token_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_documents())
    )
    pieces_df = best_fit.tokenize_and_split_documents(
        docs_df, get_tokenizer_path(), 64, end_id=50256
    )
    packed_df = best_fit.assign_pieces_to_sequences(
        with_conflicting_columns(pieces_df), 64
    ).checkpoint()
    assert_extra_columns_preserved(packed_df, {"offset"})

    doc_pieces = []
    for sequence in assemble_sequences(packed_df, 64).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        doc_boundaries = [b for b in sequence.boundaries if b.doc_id == 10]
        doc_pieces += [
            (b.start, ids[b.offset : b.offset + b.length]) for b in doc_boundaries
        ]
    ids = [token for _, tokens in sorted(doc_pieces) for token in tokens]
    text = docs_df.filter("doc_id = 10").first().text
    assert Tokenizer.from_file(get_tokenizer_path()).decode(ids) == text


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="do not fit"):
        best_fit.assign_pieces_to_sequences(
            spark.createDataFrame([(9,)], "length long"), 8
        )
