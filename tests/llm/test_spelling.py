"""Tests for spelling variants against a brute-force edit search. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspan.llm import spelling
from tests.llm.corpus import (
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)


def generate_single_edits(word: str, alphabet: set[str]) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        a + c + suffix
        for a, b in splits
        for c in {"", *alphabet}
        for suffix in (b, b[1:])
    }
    return edits - {word}


def compute_expected_neighbors(words: set[str]) -> dict[str, set[str]]:
    alphabet = set("".join(words))
    return {word: generate_single_edits(word, alphabet) & words for word in words}


def compute_expected_spellings(counts: Counter) -> list[tuple]:
    neighbors = compute_expected_neighbors(
        {word for word, n in counts.items() if len(word) >= 6 and n >= 5}
    )
    forms = {}
    for word, candidates in neighbors.items():
        most_frequent = min(candidates, key=lambda w: (-counts[w], w), default=None)
        if most_frequent and counts[most_frequent] >= 5 * counts[word]:
            forms[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word in neighbors
    )


def compute_expected_pairs(words: set[str]) -> list[list[str]]:
    neighbors = compute_expected_neighbors(words)
    return sorted([a, b] for a in neighbors for b in neighbors[a] if a < b)


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.text("abcé\U0001f600", min_size=1, max_size=5), min_size=1),
    st.integers(1, 6),
)
def test_trie_finds_each_single_edit_pair_once(words, n_groups):
    word_list = list(words)
    encoded = spelling.EncodedWords(pa.array(word_list), {ord("a"): 0}, n_groups)
    actual = [
        sorted([word_list[a], word_list[b]])
        for queries, matches in spelling.FrequencyTrie(encoded).near(encoded)
        for a, b in zip(queries, matches)
    ]
    assert sorted(actual) == compute_expected_pairs(words)


def test_trie_search_reaches_only_leaves_within_edit_budget():
    rng = random.Random(1)
    words = list(
        {"".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(300)}
    )
    encoded = spelling.EncodedWords(pa.array(words), {}, 8)
    trie = spelling.FrequencyTrie(encoded)
    reached = {
        pair
        for hits in trie.reachable_leaves(encoded.counts)
        for pair in zip(*hits[:2])
    }
    for a, b in combinations(range(len(words)), 2):
        left, right = Counter(words[a]), Counter(words[b])
        in_budget = (left - right).total() <= 1 and (right - left).total() <= 1
        assert (
            (a, trie.leaf[b]) in reached or (b, trie.leaf[a]) in reached
        ) == in_budget


@pytest.mark.parametrize("shard_words", [40, spelling.WORDS_PER_SHARD])
@pytest.mark.parametrize("blocked", [False, True])
def test_finds_all_pairs_regardless_of_shard_and_block_size(
    spark, request, shard_words, blocked
):
    if blocked:
        request.getfixturevalue("small_blocks")
    rng = random.Random(2)
    words = {"".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(500)}
    words |= {
        *map("".join, permutations("abcde")),
        "a" * 300,
        "a" * 299 + "b",
        "a" * 301,
    }
    words_df = spark.createDataFrame(
        [(w,) for w in [*words, *words, "", None]], "word string"
    )
    actual = spelling.find_single_edit_pairs(
        with_conflicting_columns(words_df), shard_words=shard_words
    ).collect()
    assert sorted(map(sorted, actual)) == compute_expected_pairs(words)


def test_group_spellings_breaks_ties_and_resolves_chains(spark):
    counts = Counter({"x" * (6 + step): 5 ** (step + 1) for step in range(6)})
    counts |= {
        "carrot": 5,
        "carrat": 25,
        "carrét": 25,
        "parrot": 24,
        "carro": 900,
        "carrots": 4,
    }
    counts |= {"lonely": 7, "twinsa": 9, "twinsb": 9}
    words_df = spark.createDataFrame(
        [(w,) for w in [*counts.elements(), None]], "word string"
    )
    actual = sorted(
        map(
            tuple,
            spelling.group_spellings(with_conflicting_columns(words_df)).collect(),
        )
    )
    assert actual == compute_expected_spellings(counts)
    assert ("carrot", "carrat", "carrat", 5, 3, 25) in actual
    assert ("x" * 6, "x" * 7, "x" * 11, 5, 1, 25) in actual


def test_iterations_are_bounded_by_longest_chain_when_ratio_is_near_one(spark):
    counts = Counter(
        {"spelling": 3000, "speling": 2000, "spelin": 1999, "unrelated": 5}
    )
    words_df = spark.createDataFrame(
        [(word,) for word in counts.elements()], "word string"
    )
    actual = spelling.group_spellings(words_df, min_ratio=1.0001).select(
        "word", "form", "root"
    )
    assert sorted(map(tuple, actual.collect())) == [
        ("spelin", "speling", "spelling"),
        ("speling", "spelling", "spelling"),
        ("spelling", None, "spelling"),
        ("unrelated", None, "unrelated"),
    ]


def test_spelling_variants_match_reference(spark, corpus_dir):
    corpus_text = "\n".join(row["text"] or "" for row in read_rows(corpus_dir))
    counts = Counter(re.findall("[a-zÀ-ÿ]+", corpus_text.encode().lower().decode()))
    actual = spelling.spelling_variants(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == compute_expected_spellings(counts)


def test_extract_words_handles_edge_case_documents(spark):
    docs = with_conflicting_columns(spark.createDataFrame(make_edge_case_documents()))
    counts = Counter(map(tuple, spelling.extract_words(docs).collect()))
    assert counts[4, "words"] == counts[12, "x" * 20_000] == counts[13, "É"] == 1
    assert counts[11, "again"] == 3000 and not any(
        doc_id in (0, 1, 2, 14) for doc_id, _ in counts
    )
