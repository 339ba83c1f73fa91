"""Tests for source mixing, sequence packing, sharding and the end-to-end corpus pipeline."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

import corpus_pipeline
from tallyspan.llm import mixing, packing, sharding
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: remaining * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 2 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def compute_expected_sample(docs, targets: dict) -> Counter:
    """Sample each source up to its word target, following each epoch's shuffle order."""
    sort_keys = [
        f"xxhash64(0, {epoch}, doc_id, xxhash64(source, text))" for epoch in (0, 1)
    ]
    rows = docs.selectExpr(*sort_keys, "doc_id", "source", "text").collect()
    remaining = {source: int(target + 0.5) for source, target in targets.items()}
    sampled = Counter()
    for epoch in (0, 1):
        for i in sorted(range(len(rows)), key=lambda i: rows[i][epoch]):
            n_words = min(len(split_words(rows[i].text)), remaining[rows[i].source])
            sampled[i] += n_words
            remaining[rows[i].source] -= n_words
    return Counter((row.doc_id, sampled[i]) for i, row in enumerate(rows))


def test_source_mix_meets_per_source_targets(spark, corpus_dir, all_plans_of):
    rows = [
        (r["doc_id"], r["source"], len(split_words(r["text"])))
        for r in read_rows(corpus_dir)
    ]
    sizes, sampled = Counter(), Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = compute_expected_targets(sizes)

    mix = mixing.source_mix(spark, corpus_dir)
    actual = mix.collect()
    assert Counter((row.doc_id, row.source, row.size) for row in actual) == Counter(
        rows
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        assert (
            abs(row.taken - row.size * row.target / max(row.source_size, 1)) <= row.size
        )
        sampled[row.source] += row.taken
    assert all(abs(sampled[source] - targets[source]) <= 0.5 + 1e-6 for source in sizes)
    assert Counter(
        (row.doc_id, row.taken) for row in actual
    ) == compute_expected_sample(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), targets
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", all_plans_of(mix))


def test_every_schedule_prefix_approximates_source_weights(spark):
    point_ranges = [(1, 0, 2999), (2, 3000, 3009), (3, 3010, 4999)]
    ranges_df = spark.createDataFrame(
        point_ranges, ["source_no", "first_point", "last_point"]
    )
    slots = sorted(mixing.schedule_slots(ranges_df).collect())
    for source_no, first, last in point_ranges:
        source_mask = np.array([slot.source_no == source_no for slot in slots])
        assert [s.block for s in slots if s.source_no == source_no] == list(
            range(last - first + 1)
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 5


def test_mixing_fills_fixed_size_blocks_regardless_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 5 + n), "en", "abc"[n % 3]) for n in [*range(30), 0, 0]
    ]
    docs = with_conflicting_columns(spark.createDataFrame(documents(rows)))
    weights = spark.createDataFrame(
        [("a", 2.0), ("b", 1.0), ("z", 5.0)], ["source", "weight"]
    )
    mixes = [
        mixing.mix_sources(docs.repartition(n), weights, 0.9, block_words=16)
        for n in (1, 5)
    ]
    pieces = [sorted(mix.pieces.drop("row_id").collect()) for mix in mixes]
    assert pieces[0] == pieces[1]

    words_by_slot = Counter()
    words_by_source = Counter()
    for piece in pieces[0]:
        assert piece.slot_offset == words_by_slot[piece.slot]
        words_by_slot[piece.slot] += piece.n_words
        words_by_source[piece.source] += piece.n_words
    assert sum(n_words != 16 for n_words in words_by_slot.values()) <= 2
    assert words_by_source == {"a": 357, "b": 179}

    mixed = mixing.apply_mix_plan(docs, mixes[0]).cache()
    actual = mixed.collect()
    assert [row.doc_id for row in actual] == [
        p.doc_id for p in pieces[0] if p.first_word == 0
    ]
    assert sum(len(split_words(row.text)) for row in actual) == words_by_source.total()
    assert all(
        generate_text(row.doc_id, 5 + row.doc_id).startswith(row.text) for row in actual
    )
    assert_extra_columns_preserved(mixed, replaced=set())


def assert_packed_exactly(pieces: list, rows: list[dict]) -> None:
    """Assert that pieces fill sequences without gaps and cover each row's tokens exactly once."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected_ids = defaultdict(list)
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        expected_ids[row["doc_id"], len(ids)].append(np.array(ids, "<u4"))

    position, ids, doc_offset = 0, [], 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if doc_offset == len(ids):
            ids = expected_ids[piece.doc_id, piece.doc_tokens].pop()
            doc_offset = 0
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert piece.start == doc_offset and 0 < piece.length <= 4096 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            ids[doc_offset : doc_offset + piece.length].tobytes()
        )
        position = position + piece.length
        doc_offset = doc_offset + piece.length
    assert doc_offset == len(ids) and not any(expected_ids.values())


def test_packed_pieces_contain_every_token_exactly_once(spark, corpus_dir):
    assert_packed_exactly(
        packing.packed_pieces(spark, corpus_dir).collect(), read_rows(corpus_dir)
    )


def test_sequences_decode_to_original_documents(spark):
    texts = {n: f" {generate_text(n, n)}\n\né\U0001f600" for n in range(40)}
    docs = with_conflicting_columns(
        spark.createDataFrame(documents(texts.items()))
    ).repartition(7)
    path = get_tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, sequence_length=48, end_id=50256)

    tokens = defaultdict(list)
    for sequence in sorted(packing.assemble_sequences(pieces, 48, pad_id=9).collect()):
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 48
        )
        assert set(ids[sequence.n_tokens :]) <= {9}
        for offset, length, doc_id, start in sequence.boundaries:
            assert start == len(tokens[doc_id])
            tokens[doc_id] += ids[offset : offset + length]
    tokenizer = Tokenizer.from_file(path)
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens.items()
    } == texts


@pytest.fixture(scope="module")
def encoder():
    return packing.Encoder(Tokenizer.from_file(get_tokenizer_path()))


@settings(deadline=None, max_examples=500)
@given(
    st.text(packing.LATIN_LETTERS + packing.PUNCTUATION + " ")
    | st.text("aSé\u0301'. \n1")
    | st.text()
)
def test_per_word_encoding_matches_full_text_encoding(encoder, text):
    assert encoder.spelling
    (ids,) = encoder.by_word(pa.array([text])).to_pylist()
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected


def test_case_sensitive_tokenizer_disables_fast_path():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer.normalizer = normalizers.NFC()
    encoder = packing.Encoder(tokenizer)
    texts = pa.array(["Two WORDS."])
    assert not encoder.spelling and encoder.by_word(texts) == encoder.whole(texts)


def assert_shards_balanced_and_contiguous(
    assignments: list, n_shards: int, slack: float
) -> None:
    sizes = [row.size or 0 for row in assignments]
    for shard in {row.shard for row in assignments}:
        shard_rows = [row for row in assignments if row.shard == shard]
        assert 0 <= shard < n_shards
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        load = sum(row.size or 0 for row in shard_rows)
        assert load <= (1 + slack) * sum(sizes) / n_shards + max(sizes)


def test_shard_layout(spark, corpus_dir, all_plans_of):
    texts = [
        (row["doc_id"], (row["text"] or "").encode()) for row in read_rows(corpus_dir)
    ]
    layout = sharding.shard_layout(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", all_plans_of(layout)
    )
    actual = layout.collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert all(row.grown_shard is None for row in actual)
    assert_shards_balanced_and_contiguous(actual, 24, 0.02)

    rows_with_id = [row for row in actual if row.doc_id is not None]
    assert len({(row.text_crc32, row.shard) for row in rows_with_id}) == len(
        {r.text_crc32 for r in rows_with_id}
    )


def test_write_shards_preserves_all_rows(spark, awkward_corpus, tmp_path):
    docs = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    layout = sharding.shard_layout(spark, awkward_corpus, 3)
    sharding.write_shards(with_conflicting_columns(docs), layout, f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    for expected in (docs, layout.select("doc_id", "shard", "slot")):
        assert Counter(stored.select(expected.columns).collect()) == Counter(
            expected.collect()
        )
    assert_extra_columns_preserved(stored, replaced={"shard", "slot"})


def test_oversized_group_is_split_across_shards(spark, tmp_path):
    rows = [(n, generate_text(0 if n % 3 == 0 else n, 20)) for n in range(900)]
    actual = sharding.shard_layout(
        spark, write_corpus(tmp_path, documents(rows)), 8
    ).collect()
    assert_shards_balanced_and_contiguous(actual, 8, 0.02)


def test_full_shards_swap_rows_to_colocate_duplicate_pairs(spark, tmp_path):
    rows = [(n, generate_text(n // 2, 20)) for n in range(6000)]
    actual = sharding.shard_layout(
        spark, write_corpus(tmp_path, documents(rows))
    ).collect()
    assert_shards_balanced_and_contiguous(actual, 24, 0.02)
    assert len({(row.doc_id // 2, row.shard) for row in actual}) == 3000


def test_group_of_many_small_rows_is_colocated_if_it_fits(spark, tmp_path):
    rows = [(n, "a") for n in range(20_000)] + [
        (-n, generate_text(n, 400)) for n in range(1, 400)
    ]
    actual = sharding.shard_layout(
        spark, write_corpus(tmp_path, documents(rows)), 5
    ).collect()
    assert_shards_balanced_and_contiguous(actual, 5, 0.02)
    assert len({row.shard for row in actual if row.doc_id >= 0}) == 1


def test_label_propagation_reduces_edge_cut_on_clustered_graph(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(5)
    ]
    edges_df = spark.createDataFrame([*edges, (1, None), (2, 9999)], "a long, b long")
    sizes = [(n, rng.randint(1, 9)) for n in range(400)] + [
        (None, 4),
        (500, None),
        (3, 2),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(sizes, "doc_id long, size long")
    )

    edge_cuts = []
    for max_rounds in (0, 2, 10):
        assignments = sharding.assign_shards(
            docs, edges_df, 4, slack=0.15, max_rounds=max_rounds
        ).collect()
        assert len(assignments) == len(sizes) and assignments[0].draw == "mine"
        assert_shards_balanced_and_contiguous(assignments, 4, 0.15)
        shard_by_doc = {row.doc_id: row.shard for row in assignments}
        edge_cuts.append(sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges))
    assert (
        edge_cuts[0] > edge_cuts[1] > edge_cuts[2] and edge_cuts[2] < 0.2 * edge_cuts[0]
    )


def test_label_propagation_converges_to_local_optimum(spark):
    rng = random.Random(1)
    edges = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(45)}
    edges |= {(n, n + 1) for n in range(0, 40, 2)}
    docs = spark.createDataFrame([(n, 1) for n in range(40)], "doc_id long, size long")
    assignments = sharding.assign_shards(
        docs, spark.createDataFrame(sorted(edges), ["a", "b"]), 3, 0.15
    )
    shard_by_doc = dict(assignments.select("doc_id", "shard").collect())
    available_shards = [
        s
        for s, load in Counter(shard_by_doc.values()).items()
        if load + 1 <= 1.15 * 40 / 3
    ]
    assert available_shards
    for doc_id, current_shard in shard_by_doc.items():
        votes = Counter(
            shard_by_doc[a + b - doc_id] for a, b in edges if doc_id in (a, b)
        )
        assert all(votes[shard] <= votes[current_shard] for shard in available_shards)


def test_hub_salting_limits_skew_without_changing_assignments(spark):
    pairs = [(0, n) for n in range(1, 600)] + [(n, 1) for n in range(2, 300)]
    pairs += [(n, n + 1) for n in range(2, 599, 2)]
    edges_df = spark.createDataFrame(pairs, "a long, b long")

    edges = sharding.salt_hub_edges(edges_df, links_per_salt=25)[0].collect()
    symmetric_pairs = pairs + [(b, a) for a, b in pairs]
    assert Counter((edge.doc_id, edge.neighbor) for edge in edges) == Counter(
        symmetric_pairs
    )
    for endpoint in ("doc_id", "neighbor"):
        assert (
            max(
                Counter(
                    (edge[endpoint], edge[f"{endpoint}_salt"]) for edge in edges
                ).values()
            )
            <= 50
        )

    docs = spark.createDataFrame(
        [(n, 1 + n % 7) for n in range(800)], "doc_id long, size long"
    )
    unsalted, salted = (
        sharding.assign_shards(
            docs, edges_df, 4, max_rounds=2, links_per_salt=limit
        ).collect()
        for limit in (1000, 25)
    )
    assert sorted(unsalted) == sorted(salted)
    assert_shards_balanced_and_contiguous(salted, 4, 0.02)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_text(500, 60)
    rows = [(n, generate_text(n, 80 + 20 * n), "en", "abc"[n % 3]) for n in range(60)]
    # Add synthetic low-quality text, an exact duplicate, a near-duplicate and two documents
    # that share a passage.
    rows += [(n, generate_text(n, n).replace(" ", "$$$ ")) for n in range(100, 130)]
    rows += [(200, rows[5][1]), (201, rows[59][1] + " end")]
    rows += [(n, f"{generate_text(n, 100)} {passage}", "en", "a") for n in (300, 301)]
    labels = [(n, int(n < 100)) for n in range(0, 130, 2)]
    data_dir = write_corpus(tmp_path, documents(rows), labels)

    pieces = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    filtered, deduped, substring_deduped, mixed = (
        spark.read.parquet(f"{data_dir}/out/{name}/v00000001/rows").toArrow()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        table.schema == documents([]).schema
        for table in (filtered, deduped, substring_deduped, mixed)
    )
    assert sorted(filtered["doc_id"].to_pylist()) == [*range(60), 200, 201, 300, 301]
    assert sorted(deduped["doc_id"].to_pylist()) == [*range(60), 300, 301]
    (changed,) = [
        row for row in substring_deduped.to_pylist() if row not in deduped.to_pylist()
    ]
    assert (changed["doc_id"], changed["text"]) == (301, generate_text(301, 100) + " ")
    assert changed["n_chars"] == len(changed["text"])

    n_before, n_after = (
        len(" ".join(t["text"].to_pylist()).split()) for t in (substring_deduped, mixed)
    )
    assert n_after == pytest.approx(1.5 * n_before, abs=2)
    assert_packed_exactly(pieces, mixed.to_pylist())


def test_pipeline_resumes_after_failure_and_writes_expected_tokens(spark, tmp_path):
    rows = [(n, generate_text(n, 300), "en", "ab"[n % 2]) for n in range(12)]
    data_dir = write_corpus(tmp_path, documents(rows).drop_columns("n_chars"))

    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("raise_error('stopped')")

    with pytest.raises(Exception, match="stopped"):
        stages = [*corpus_pipeline.STAGES[:3], ("source_mixing", failing_stage)]
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out", stages)
    sequences = sorted(
        corpus_pipeline.write_training_sequences(
            spark, data_dir, f"{data_dir}/out"
        ).collect()
    )
    assert os.listdir(f"{data_dir}/out/substring_dedup") == ["v00000001"]

    mixed = spark.read.parquet(f"{data_dir}/out/source_mixing/v00000002/rows")
    assert mixed.columns == ["doc_id", "text", "lang", "source"]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    actual = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for offset, length, _, start in sequence.boundaries:
            actual += [[]] * (start == 0)
            actual[-1] += ids[offset : offset + length]
    encodings = [
        tokenizer.encode(row.text, add_special_tokens=False) for row in mixed.collect()
    ]
    assert sorted(actual) == sorted(encoding.ids + [2] for encoding in encodings)


def test_pipeline_handles_empty_input(spark, empty_corpus, tmp_path):
    assert corpus_pipeline.write_training_sequences(
        spark, empty_corpus, str(tmp_path)
    ).isEmpty()
    assert corpus_pipeline.run(spark, empty_corpus, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_extra_columns(
    spark, awkward_corpus, name, stage
):
    docs = with_conflicting_columns(spark.createDataFrame(make_edge_case_documents()))
    result = stage(spark, docs, awkward_corpus).cache()
    if name == "packing":
        assert_packed_exactly(result.collect(), make_edge_case_documents().to_pylist())
    else:
        assert result.dtypes == docs.dtypes and result.count() > 0
        assert_extra_columns_preserved(result, replaced=set())
