"""Test SimHash, embedding and substring deduplication against brute-force references."""

import hashlib
import math
import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspan.llm import embeddings, simhash, substrings
from tallyspan.operators.components import components_by_stars
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def find_min_reachable_ids(ids: list, adjacency: np.ndarray) -> list:
    """Return the smallest non-null id in each row's connected component, using BFS."""
    result = {}
    for start in range(len(ids)):
        if start not in result:
            visited = frontier = {start}
            while (
                frontier := set(np.flatnonzero(adjacency[list(frontier)].any(axis=0)))
                - visited
            ):
                visited = visited | frontier
            min_id = min((ids[i] for i in visited if ids[i] is not None), default=None)
            result.update(dict.fromkeys(visited, min_id))
    return [result[row] for row in range(len(ids))]


def test_connected_components_of_chain_star_and_self_loops(spark):
    order = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(order, order[1:]),
        *((999, n) for n in range(500, 700)),
        (7, 7),
        (900, 900),
    ]
    components_df = components_by_stars(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert sorted(components_df.collect()) == expected


def compute_expected_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_simhash_groups_match_brute_force(spark, corpus_dir):
    rows = read_rows(corpus_dir)
    ids = [row["doc_id"] for row in rows]
    fingerprints = np.array(
        [compute_expected_fingerprint(row["text"]) for row in rows], np.uint64
    )
    components = find_min_reachable_ids(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    expected = zip(ids, [f"{value:016x}" for value in fingerprints], components)
    actual = simhash.simhash_groups(spark, corpus_dir).drop("kept").collect()
    assert Counter(actual) == Counter(expected)


def make_clustered_fingerprints(n: int, n_bits: int) -> np.ndarray:
    """Generate fingerprints with long shared bit runs by random walks from two starting values."""
    rng = random.Random(n)
    bits = [63, *rng.sample(range(63), n_bits - 1)]
    values = [0, rng.getrandbits(64)]
    while len(values) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 5])
def test_trie_self_join_matches_brute_force(monkeypatch, max_distance):
    monkeypatch.setattr(simhash, "NODE_PAIRS_PER_STEP", 500)
    leaves = make_clustered_fingerprints(600, 64)
    adjacency = np.bitwise_count(leaves[:, None] ^ leaves) <= max_distance
    roots = simhash.self_join_tries(leaves, np.array([0]), max_distance)
    assert roots.tolist() == find_min_reachable_ids(list(range(len(leaves))), adjacency)


@pytest.mark.parametrize("max_leaves", [40, 10_000])
def test_splitting_oversized_subtries_preserves_components(spark, max_leaves):
    fingerprints = make_clustered_fingerprints(800, 30)
    ids = list(range(len(fingerprints)))
    df = spark.createDataFrame(
        pa.table({"node": ids, "fingerprint": fingerprints.view(np.int64)})
    )
    adjacency = np.zeros((len(ids), len(ids)), bool)
    for a, b in simhash.link_fingerprints(df, 3, max_leaves).collect():
        adjacency[a, b] = adjacency[b, a] = True
    expected_adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    assert find_min_reachable_ids(ids, adjacency) == find_min_reachable_ids(
        ids, expected_adjacency
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(make_edge_case_documents())
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df).cache()
    ids = [row.doc_id for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == docs_df.columns
    assert [ids.count(doc_id) for doc_id in (0, 1, 2, 7, 8, 9, None)] == [
        1,
        0,
        0,
        1,
        0,
        2,
        1,
    ]
    assert_extra_columns_preserved(deduplicated_df, replaced=set())


def compute_expected_vector_groups(rows: list[tuple]) -> Counter:
    ids = [vec_id for vec_id, _ in rows]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    vectors = [np.array(vector or [], float) for _, vector in rows]
    valid_indices = [
        i for i, v in enumerate(vectors) if np.isfinite(v).all() and v.any()
    ]
    for dimension in {len(vectors[i]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(vectors[i]) == dimension]
        unit_vectors = np.array([vectors[i] / math.hypot(*vectors[i]) for i in indices])
        adjacency[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T >= 0.95
    np.fill_diagonal(adjacency, False)
    return Counter(
        zip(ids, adjacency.sum(axis=1).tolist(), find_min_reachable_ids(ids, adjacency))
    )


def make_near_duplicate_vectors(n: int, dimension: int) -> np.ndarray:
    """Generate random vectors, noisy copies above and below the threshold, and a large cluster."""
    rng = np.random.default_rng(n)
    base = rng.standard_normal((n, dimension))
    noisy_copies = base[: n // 3] + 0.31 * rng.standard_normal((n // 3, dimension))
    cluster = base[-1] + 0.2 * rng.standard_normal((n // 2, dimension))
    return rng.permutation(np.vstack([base, noisy_copies, cluster]))


def test_embedding_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    actual = embeddings.embedding_groups(spark, sample_dir).collect()
    assert Counter(row[:3] for row in actual) == compute_expected_vector_groups(rows)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_cross_shard_search_has_high_recall_and_no_false_positives(spark):
    rows = list(enumerate(make_near_duplicate_vectors(1500, 32).tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    actual = embeddings.group_similar_vectors(df, shard_size=1000).collect()
    expected = {
        vec_id: (n, component)
        for vec_id, n, component in compute_expected_vector_groups(rows)
    }

    assert all(row.n_links <= expected[row.vec_id][0] for row in actual)
    assert all(
        expected[row.component_id][1] == expected[row.vec_id][1] for row in actual
    )
    recalls = [
        row.n_links / expected[row.vec_id][0]
        for row in actual
        if expected[row.vec_id][0]
    ]
    assert np.mean(recalls) >= 0.98
    assert max(row.n_links for row in actual) > max(embeddings.SEARCH_BEAM_WIDTHS)


def test_shard_banding_reduces_shuffle_without_changing_results(spark):
    rows = [
        (i, 1, vector)
        for i, vector in enumerate(make_near_duplicate_vectors(700, 16).tolist())
    ]
    vectors_df = spark.createDataFrame(
        rows, "node long, copies long, vector array<double>"
    )
    index_df = embeddings.build_index(vectors_df, 65, 0.95, 0.97).checkpoint()
    assert index_df.select("shard").distinct().count() == 20

    min_band_bytes = 1
    max_band_bytes = embeddings.MAX_BAND_BYTES
    assert embeddings.replicate_to_band_pairs(
        index_df, 65, min_band_bytes
    ).count() == 20 * len(rows)
    assert embeddings.replicate_to_band_pairs(
        index_df, 65, max_band_bytes
    ).count() == 5 * len(rows)

    expected = compute_expected_vector_groups([(i, vector) for i, _, vector in rows])
    for band_bytes in (min_band_bytes, max_band_bytes):
        n_links, adjacency = Counter(), np.zeros((len(rows), len(rows)), bool)
        for node, root, count in embeddings.search_index(
            index_df, 0.95, 65, band_bytes
        ).collect():
            n_links[node] += count
            adjacency[node, root] = adjacency[root, node] = True
        ids = list(range(len(rows)))
        components = find_min_reachable_ids(ids, adjacency)
        assert (
            Counter((i, n_links[i], root) for i, root in zip(ids, components))
            == expected
        )


@pytest.mark.parametrize("n_rows", [0, 3, 100])
def test_embedding_groups_match_brute_force_on_edge_cases(spark, n_rows):
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0]),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
    ]
    rows += [(6, [math.inf, 1.0]), (7, [1.0, 0.0]), (7, [1.0, 0.0]), (8, [1.0, -0.0])]
    rows += [
        (9, [1e300, 1e299]),
        (10, [1e-300, 4e-301]),
        (None, [2.0, 0.1]),
        (None, [0.0, -1.0]),
    ]
    rows += [
        (11, [1.0, 0.0, 0.0]),
        (12, [3.0]),
        (13, [4.0]),
        (13, [-4.0]),
        (14, [0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows[:n_rows], "vec_id long, embedding array<double>")
    actual = embeddings.group_similar_vectors(
        with_conflicting_columns(df), shard_size=2
    ).collect()
    assert Counter(row[:3] for row in actual) == compute_expected_vector_groups(
        rows[:n_rows]
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_audit_widens_beam_then_falls_back_to_full_scan_as_graph_degrades():
    vectors = np.random.default_rng(0).standard_normal((3000, 48))
    graph = embeddings.HNSWGraph(pa.chunked_array([vectors.tolist()]))
    baseline_width, recall = graph.audit(0.95, 0.9)
    assert baseline_width == min(embeddings.SEARCH_BEAM_WIDTHS) and recall >= 0.9

    graph.layers[0][np.random.default_rng(1).random(graph.layers[0].shape) < 0.7] = -1
    beam_width, recall = graph.audit(0.95, 0.9)
    assert beam_width > baseline_width and recall >= 0.9

    graph.layers[0][:] = -1
    assert graph.audit(0.95, 0.9) == (embeddings.FULL_SCAN, 1.0)


def compute_expected_removals(rows: list[dict], window: int) -> list[tuple]:
    """Return ``(doc_id, n_words, n_removed, cleaned_text)`` for each row."""
    first_doc_ids = {}
    docs = [(row["doc_id"], split_words(row["text"])) for row in rows]
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_ids.setdefault(" ".join(words[i : i + window]), doc_id)
    results = []
    for doc_id, words in docs:
        removed = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[" ".join(words[i : i + window])] < doc_id
            ):
                removed[i : i + window] = True
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        results.append((doc_id, len(words), int(removed.sum()), cleaned_text))
    return results


def test_passage_removal_matches_brute_force(spark, corpus_dir):
    expected = [
        (*fields, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for *fields, cleaned_text in compute_expected_removals(
            read_rows(corpus_dir), 50
        )
    ]
    actual = substrings.repeated_passage_removal(spark, corpus_dir).collect()
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    ("window", "shard_passages"), [(1, 50), (9, 3), (9, 4096), (50, 4)]
)
def test_passage_removal_handles_dense_repeats_and_skewed_anchors(
    spark, window, shard_passages
):
    common = generate_text(0, 60)
    texts = [generate_text(n, 20 + 3 * n, vocabulary=2 + n % 2) for n in range(40)]
    texts += [
        f"{generate_text(n, n % 40)} {common[n % 90 :]} {generate_text(n % 7, 30)}"
        for n in range(100, 160)
    ]
    table = documents(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    cleaned_df = substrings.remove_repeated_passages(
        spark.createDataFrame(table), window, shard_passages
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in cleaned_df.collect()
    ]
    assert sorted(actual) == sorted(
        compute_expected_removals(table.to_pylist(), window)
    )


def test_passage_extraction_appears_once_in_final_plan(spark, sample_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result_df = substrings.repeated_passage_removal(spark, sample_dir)
        result_df.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("MapInArrow list_places") == 1


def test_passage_removal_preserves_whitespace_and_extra_columns(spark):
    table = documents([(1, "a b c d"), (2, " x\ta b\nc  y\n\nb c d z "), (3, None)])
    docs_df = with_conflicting_columns(spark.createDataFrame(table))
    cleaned_df = (
        substrings.remove_repeated_passages(docs_df, window=3).orderBy("doc_id").cache()
    )
    assert [(row.text, row.spans) for row in cleaned_df.collect()] == [
        ("a b c d", []),
        (" x\ty\n\nz ", [(1, 4), (5, 8)]),
        (None, []),
    ]
    assert_extra_columns_preserved(
        cleaned_df, replaced={"n_words", "n_removed", "spans"}
    )


DOC_PASSAGES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 4), st.text("123", min_size=1, max_size=25)),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, max_examples=200)
@given(DOC_PASSAGES_STRATEGY, DOC_PASSAGES_STRATEGY)
def test_matching_statistics_match_brute_force(indexed, queries):
    def to_symbols(passages):
        return np.array([int(symbol) for _, text in passages for symbol in text + "0"])

    indexed = [*indexed, (9, "123")]
    doc_ids = np.array([doc_id for doc_id, text in indexed for _ in text + "0"])
    index = substrings.FMIndex(to_symbols(indexed), doc_ids)
    actual = index.matching_statistics(
        to_symbols(queries), np.array([i for i, _ in queries])
    )

    expected = []
    for query_doc_id, text in queries:
        earlier = "0".join(
            passage for doc_id, passage in indexed if doc_id < query_doc_id
        )
        for i in range(len(text) + 1):
            expected.append(
                max(n for n in range(len(text) - i + 1) if text[i : i + n] in earlier)
            )
    assert actual.tolist() == expected


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 5000), st.sampled_from([1, -1]))
def test_range_minimum_tree_finds_nearest_smaller_value(seed, size, step):
    rng = np.random.default_rng(seed)
    values = 300 - np.minimum(rng.geometric(0.3, size), 300)
    starts = rng.integers(0, size, 50)
    limits = rng.integers(270, 302, 50)
    actual = substrings.RangeMinimumTree(values).nearest_below(starts, limits, step)
    for start, limit, position in zip(starts, limits, actual):
        matches = [i for i in range(size)[start::step] if values[i] < limit]
        assert position == matches[0] if matches else position >= size


def test_fm_index_is_smaller_than_source_text(sample_dir):
    words = [
        word for row in read_rows(sample_dir) for word in split_words(row["text"])
    ][:240_000]
    symbols = np.unique([hash(word) for word in words], return_inverse=True)[1] + 1
    text = np.pad(symbols.reshape(-1, 60), [(0, 0), (0, 1)])
    index = substrings.FMIndex(text.ravel(), np.arange(len(text)).repeat(61))
    assert len(pickle.dumps(index)) < len(" ".join(words).encode())
