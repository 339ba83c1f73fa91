"""Tests for quality scoring, quality rules, license scanning and language identification."""

import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspan.llm import language, licenses, quality
from tallyspan.llm.automata import SuffixAutomaton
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


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_every_document_gets_a_quality_score(spark, corpus_dir):
    actual = quality.quality_scores(spark, corpus_dir).collect()
    expected_ids = Counter(row["doc_id"] for row in read_rows(corpus_dir))
    assert Counter(row.doc_id for row in actual) == expected_ids
    for row in actual:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.5,
        )


def test_quality_classifier_recall_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    actual = (
        quality.quality_scores(spark, sample_dir).where(F.col("held_out")).collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in actual if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(
        (n, generate_text(n, 20 + n) + " $$$" * (n % 2) * n) for n in range(40)
    )
    scores = []
    for flip in (0, 1):
        (tmp_path / str(flip)).mkdir()
        labels = [(n, (n + 1 + flip * is_held_out(n)) % 2) for n in range(40)]
        data_dir = write_corpus(tmp_path / str(flip), docs, labels)
        actual = quality.quality_scores(spark, data_dir).collect()
        scores.append([row.score for row in sorted(actual)])
    assert scores[0] == pytest.approx(scores[1])


def compute_expected_statistics(text: str | None) -> list[float]:
    words = split_words(text)
    chars = "".join(words)
    categories = Counter(
        "stop" if c in ".,;:?" else unicodedata.category(c) for c in chars
    )
    n_digits = sum(n for category, n in categories.items() if category[0] == "N")
    n_symbols = sum(n for category, n in categories.items() if category[0] in "PSZC")
    word_counts = np.array(
        [len(set(words)), sum(len(word) in (2, 3) for word in words)]
    )
    char_counts = np.array([categories["Lu"], n_digits, categories["stop"], n_symbols])
    ratios = [*word_counts / max(len(words), 1), *char_counts / max(len(chars), 1)]
    return [
        *np.log1p([len(words), len(chars) / max(len(words), 1)]),
        *np.arcsin(np.sqrt(ratios)),
    ]


def test_default_classifier_matches_reference(spark, sample_dir):
    x = {
        row["doc_id"]: compute_expected_statistics(row["text"])
        for row in read_rows(sample_dir)
    }
    train_rows = [
        row for row in read_rows(sample_dir, "labels") if not is_held_out(row["doc_id"])
    ]
    classes = [
        np.array([x[r["doc_id"]] for r in train_rows if r["quality"] == q])
        for q in (0, 1)
    ]
    priors = [(len(samples) + 1) / (len(train_rows) + 2) for samples in classes]
    pooled_cov = sum(
        p * np.cov(samples.T, bias=True) for p, samples in zip(priors, classes)
    )
    between_class_var = (
        np.prod(priors) * (classes[1].mean(axis=0) - classes[0].mean(axis=0)) ** 2
    )

    ids, log_probs = sorted(x), []
    for prior, samples in zip(priors, classes):
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(
            0.1 * (np.diag(pooled_cov) + between_class_var) + 1e-6
        )
        centered = np.array([x[i] for i in ids]) - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_probs.append(
            np.log(prior) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    scores = [
        row.score for row in sorted(quality.quality_scores(spark, sample_dir).collect())
    ]
    assert scores == pytest.approx(
        np.exp(log_probs[1] - np.logaddexp(*log_probs)), abs=1e-6
    )


def test_scores_match_two_class_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 > 0
    x = (
        rng.standard_normal((300, quality.N_STATISTICS)) * (1 + labels[:, None])
        + labels[:, None]
    )
    features_df = spark.createDataFrame(
        list(enumerate(x.tolist())), ["doc_id", "statistics"]
    )
    labels_df = spark.createDataFrame(
        list(enumerate(map(int, labels))) * 2, ["doc_id", "quality"]
    )
    model = quality.fit_discriminant(features_df, labels_df, pooling=0, shrinkage=0)

    densities = []
    for samples in (x[~labels], x[labels]):
        covariance = np.cov(samples.T, bias=True)
        centered = x - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        weight = (len(samples) + 1) / np.sqrt(np.linalg.det(covariance))
        densities.append(weight * np.exp(-distances / 2))
    scores = [
        row.score for row in sorted(quality.score_quality(features_df, model).collect())
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(3, 1), (4, 1)], 0.75), ([(3, 0)], 1 / 3)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = with_conflicting_columns(spark.createDataFrame(make_edge_case_documents()))
    features_df = quality.with_statistics(docs)
    model = quality.fit_discriminant(
        features_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored = quality.score_quality(features_df, model)
    assert all(
        row.score == pytest.approx(score) for row in scored.select("score").collect()
    )
    assert_extra_columns_preserved(
        scored, replaced={"statistics", "score", "predicted"}
    )


def compute_expected_repetition(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_rule_counts_match_reference(spark, corpus_dir):
    expected = [
        (r["doc_id"], *compute_expected_repetition(r["text"]))
        for r in read_rows(corpus_dir)
    ]
    actual = quality.quality_rule_verdicts(spark, corpus_dir).collect()
    assert Counter(row[:7] for row in actual) == Counter(expected)
    assert all(
        row.kept == (not row.base_failed and row.lost_share <= 0.5) for row in actual
    )


def test_line_removal_metrics_match_reference(spark, corpus_dir):
    def normalize_lines(text: str | None) -> list[str]:
        alpha_lines = (
            "".join(filter(str.isalpha, line)) for line in (text or "").split("\n")
        )
        return [line.lower() for line in alpha_lines if line]

    rows = read_rows(corpus_dir)
    pages = {
        (row["source"], row["text"]) for row in rows if normalize_lines(row["text"])
    }
    n_pages = Counter(host for host, _ in pages)
    doc_freq = Counter(
        (host, line) for host, text in pages for line in set(normalize_lines(text))
    )
    expected = []
    for row in rows:
        lines, threshold = normalize_lines(row["text"]), min(
            max(0.002 * n_pages[row["source"]], 3), 1000
        )
        removed = [line for line in lines if doc_freq[row["source"], line] > threshold]
        expected.append(
            (
                row["doc_id"],
                len(removed),
                len("".join(removed)) / (len("".join(lines)) or 1),
            )
        )
    actual = quality.quality_rule_verdicts(spark, corpus_dir)
    actual = actual.select("doc_id", "n_lines_removed", "lost_share").collect()
    assert Counter(actual) == Counter(expected)


def test_duplicate_pages_do_not_cause_partition_skew(spark):
    rows = [
        (n, f"all pages\n{generate_text(n if n % 3 == 0 else 1, 9)}")
        for n in range(6000)
    ]
    docs = spark.createDataFrame(documents(rows + [(None, None)] * 2000))
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        cleaned = quality.remove_frequent_lines(docs).withColumn(
            "task", F.spark_partition_id()
        )
        actual = cleaned.collect()
    finally:
        for name in overrides:
            spark.conf.unset(name)
    assert Counter(row.n_lines_removed for row in actual) == {1: 6000, 0: 2000}
    assert max(Counter(row.task for row in actual).values()) < 1500


def test_repetition_counts_handle_trigram_hash_collisions(spark):
    trigram_a = "w103925 b c"
    trigram_b = "w213573 b c"
    trigrams = spark.createDataFrame([trigram_a.split(), trigram_b.split()])
    assert trigrams.select(F.hash("*")).distinct().count() == 1

    texts = [f"{trigram_a} {trigram_b}", f"{trigram_a} {trigram_b} {trigram_a}"]
    counts_df = quality.with_repetition_counts(
        spark.createDataFrame(documents(enumerate(texts)))
    )
    assert [row.n_repeat_words for row in sorted(counts_df.collect())] == [0, 6]


def test_rule_verdicts_plan_has_no_python_udfs_or_text_shuffle(
    spark, sample_dir, capsys
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.quality_rule_verdicts(spark, sample_dir).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not re.search(r"\b(text|doc)#", "".join(shuffle_inputs))


def test_frequent_lines_are_removed_per_host(spark):
    rows = [
        (n, f"Visited {n} TIMES!\n{generate_text(n, 20)}\n--", "en", None)
        for n in range(4)
    ]
    rows += [(None, "visited times\nhi\nVisited, times", "en", None)]
    rows += [
        (n, f"Visited {n} times!\n{generate_text(n, 20)}", "en", "other")
        for n in range(10, 13)
    ]
    rows += [
        (n, "a text\nwith many copies", "en", "other") for n in [20, 20, 21, 22, 23, 24]
    ]
    rows += [(30, None), (31, "")]
    docs = with_conflicting_columns(spark.createDataFrame(documents(rows)))
    cleaned = quality.remove_frequent_lines(docs).cache()

    expected = [(n, f"{generate_text(n, 20)}\n--", 1, False) for n in range(4)] + [
        (None, "hi", 2, True)
    ]
    expected += [(row[0], row[1], 0, False) for row in rows[5:]]
    actual = cleaned.select("doc_id", "text", "n_lines_removed", "depleted").collect()
    assert Counter(actual) == Counter(expected)
    assert_extra_columns_preserved(cleaned, replaced={"depleted"})


@pytest.mark.parametrize(("max_limit", "n_removed"), [(1000, 11), (9, 21)])
def test_line_frequency_threshold_scales_with_host_size(spark, max_limit, n_removed):
    footers = ["ten times"] * 10 + ["eleven times"] * 11 + [""] * 79
    docs = spark.createDataFrame(
        documents((n, f"{generate_text(n, 9)}\n{footers[n]}") for n in range(100))
    )
    cleaned = quality.remove_frequent_lines(docs, max_share=0.1, max_limit=max_limit)
    assert cleaned.agg(F.sum("n_lines_removed")).first()[0] == n_removed


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abc", min_size=1, max_size=5),
)
def test_automaton_accepts_exactly_the_substrings(texts, query):
    automaton, state = SuffixAutomaton(texts), 0
    for symbol in query:
        state = None if state is None else automaton.moves[state].get(symbol)
    assert (state is not None) == any(query in text for text in texts)
    assert len(automaton.moves) <= 2 * sum(map(len, texts)) + 1


def test_license_names_are_detected_at_correct_positions(spark, corpus_dir):
    names = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for row in read_rows(corpus_dir):
        lowercased = (row["text"] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        phrases = [
            (i, " ".join(words[i : i + n])) for n in (2, 3) for i in range(len(words))
        ]
        matches = {i: names[phrase] for i, phrase in phrases if phrase in names}
        match_range = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((row["doc_id"], len(words), len(matches), *match_range, labels))

    actual = licenses.license_findings(spark, corpus_dir).collect()
    assert Counter(row[:6] for row in actual) == Counter(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_notice_matches_are_chained_across_edits(spark):
    notice_words = {t.label: t.text.split() for t in licenses.TEMPLATES if t.is_notice}
    mit = notice_words["mit"]
    texts = [
        [generate_text(0, 5), *mit, generate_text(1, 5)],
        [*mit[:20], "by Made Up Ltd", *mit[23:40], *mit[45:]],
        [*mit[:28], generate_text(2, 100), *mit[28:]],
        [*mit[40:], *mit[20:40], *mit[:20]],
        [*notice_words["lgpl"], *notice_words["bsd"], *notice_words["bsd"]],
        ["Licensed under CC BY-NC 4.0."],
    ]
    docs = spark.createDataFrame(
        documents(enumerate(" ".join(words) for words in texts))
    )
    scanned = licenses.scan_licenses(with_conflicting_columns(docs))
    intact, edited, fragmented, reordered, multiple, name_only = sorted(
        scanned.collect()
    )

    assert [(s.first_word, s.end_word) for s in intact.spans] == [
        (5, intact.n_words - 5)
    ]
    assert (intact.labels, intact.score) == (["mit"], 1.0)
    assert edited.labels == ["mit"] and 0.8 < edited.score < 0.9
    assert fragmented.labels == reordered.labels == []
    assert [span.label for span in multiple.spans if span.is_notice] == [
        "lgpl",
        "bsd",
        "bsd",
    ]
    assert (name_only.labels, name_only.score) == (["cc-by-nc"], licenses.NAME_SCORE)
    assert_extra_columns_preserved(
        scanned, replaced={"n_words", "spans", "labels", "score"}
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 25), st.integers(0, 14), st.integers(1, 14)),
        max_size=8,
    )
)
def test_chained_spans_match_reference(edits):
    """Check chaining on a synthetic notice edited by repeated keep, delete and insert steps."""
    notice = [f"w{n}" for n in range(80)]
    words, chains, offset = [], [], 0
    for n_kept, n_deleted, n_inserted in edits:
        run = notice[offset : offset + n_kept]
        if len(run) >= 4:
            if (
                not chains
                or max(len(words) - chains[-1][1], offset - chains[-1][2]) > 12
            ):
                chains.append([len(words), 0, 0, 0])
            chains[-1][1:] = (
                len(words) + len(run),
                offset + len(run),
                chains[-1][3] + len(run),
            )
        words += run + ["other"] * n_inserted
        offset += n_kept + n_deleted

    template = licenses.LicenseTemplate(
        label="made-up", text=" ".join(notice), is_notice=True
    )
    spans = licenses.TemplateMatcher([template], 4, 12, 0.6).spans(
        [w.encode() for w in words]
    )
    expected = [
        (start, end, covered / 80) for start, end, _, covered in chains if covered >= 48
    ]
    assert [(s["first_word"], s["end_word"], s["coverage"]) for s in spans] == expected


def test_distinguishes_similar_license_notices(spark):
    notices = [template for template in licenses.TEMPLATES if template.is_notice]
    cases = [(notice.label, notice.text) for notice in notices]
    # Synthetic file header: the older LGPL notice with a custom project name and license version.
    header = """Madeupware is free software; you can redistribute it and/or modify it under the
        terms of the GNU Library General Public License as published by the Free Software
        Foundation; either version 2 of the License, or (at your option) any later version."""
    cases.append(("lgpl", header))

    docs = spark.createDataFrame(documents(enumerate(text for _, text in cases)))
    scanned = sorted(licenses.scan_licenses(docs).collect())
    actual = [[span.label for span in row.spans if span.is_notice] for row in scanned]
    assert actual == [[label] for label, _ in cases]


def test_language_predictions(spark, corpus_dir):
    rows = read_rows(corpus_dir)
    actual = language.language_predictions(spark, corpus_dir).collect()
    has_letter = [
        (row["doc_id"], any(map(str.isalpha, row["text"] or ""))) for row in rows
    ]
    assert Counter((row.doc_id, row.lang_pred != "und") for row in actual) == Counter(
        has_letter
    )
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id)
        for row in actual
    )

    labels = {row["doc_id"]: row["lang"] for row in rows}
    eval_rows = [
        row
        for row in actual
        if row.held_out and row.lang_pred != "und" and labels[row.doc_id]
    ]
    assert sum(row.lang_pred == labels[row.doc_id] for row in eval_rows) >= 0.97 * len(
        eval_rows
    )


def test_phrase_counts_match_greedy_parse_of_full_text(spark):
    samples = ["abracadabra cadabré", generate_text(1, 900), "é" * 700]
    (model,) = language.train_language_models(
        spark.createDataFrame(documents(enumerate(samples)))
    )
    training_bytes = "\n".join(samples).encode()
    assert model.sample_bytes == len(training_bytes) - 2

    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("abrcd éz"), n)) for n in range(60)]
    texts += [generate_text(n, 150 * n) for n in range(12)] + [
        samples[1][7:],
        "a" + "é" * 3000,
    ]
    expected = []
    for remaining in map(str.encode, texts):
        n_phrases = n_unseen = 0
        while remaining:
            match_length = 0
            while (
                match_length < len(remaining)
                and remaining[: match_length + 1] in training_bytes
            ):
                match_length += 1
            n_phrases = n_phrases + (match_length > 0)
            n_unseen = n_unseen + (match_length == 0)
            remaining = remaining[max(match_length, 1) :]
        expected.append((n_phrases, n_unseen))
    # The second run exceeds the sequential parsing limit, so long texts also take the
    # vectorized path.
    for n_copies in (1, 7):
        actual = language.count_phrases(
            model, [text.encode() for text in texts] * n_copies
        )
        assert list(zip(*actual)) == expected * n_copies


def test_unseen_text_is_not_misclassified_as_low_resource_language(spark):
    rows = [(n, generate_text(n, 300), "en") for n in range(60)] + [(99, "ok", "xx")]
    models = language.train_language_models(spark.createDataFrame(documents(rows)))
    docs = spark.createDataFrame(
        documents([(1, "We would like five quick examples by Monday")])
    )
    assert language.identify_languages(docs, models).first().lang_pred == "en"


def test_language_identification_handles_ties_small_samples_and_long_texts(spark):
    greek = "αλφα βητα γαμμα δελτα"
    rows = [
        (1, greek, "el"),
        (2, greek, "cy"),
        (3, "an", "xx"),
        (4, "123", "yy"),
        (5, "qq", None),
    ]
    rows += [(n, generate_text(n, 200)[:999] + "e", "en") for n in range(10, 300)]
    models = language.train_language_models(
        spark.createDataFrame(documents(rows)), max_bytes=52_000
    )
    assert [model.lang for model in models] == ["cy", "el", "en", "xx"]
    assert models[2].sample_bytes == 10 * 1000

    texts = [(1, greek.upper()), (2, f"{greek} " * 500 + generate_text(99, 20_000))]
    docs = with_conflicting_columns(spark.createDataFrame(documents(texts)))
    predictions = language.identify_languages(docs, models)
    tied_doc, long_doc = sorted(predictions.collect())
    assert (tied_doc.lang_pred, tied_doc.score, long_doc.lang_pred) == ("cy", 0.0, "en")
    assert_extra_columns_preserved(predictions, replaced={"lang_pred", "score"})
    assert {
        row.lang_pred for row in language.identify_languages(docs, []).collect()
    } == {"und"}
