"""Test the physical plan properties that jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from tallyspan.plans import centers, classes, diversity, shortlists, vocabulary, words
from tallyspan.sources.folders import require_checkpoint_dir


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job) -> str:
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (words.tokenize_documents, 0),
        (words.document_term_counts, 0),
        (words.document_word_summary, 0),
        (words.word_counts, 1),
        (vocabulary.word_length_histogram, 2),
        (classes.conflicting_item_classes, 2),
    ],
)
def test_counting_jobs_have_expected_shuffles_and_no_python_udfs(
    plan_of, job, n_shuffles
):
    plan = plan_of(job)
    assert plan.count(") Exchange") == n_shuffles
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("job", [vocabulary.top_words_per_feed])
def test_rank_limits_apply_before_the_shuffle(plan_of, job):
    assert any(
        "row_number()" in line and "Partial" in line
        for line in plan_of(job).splitlines()
    )


@pytest.mark.parametrize(
    "job",
    [
        shortlists.pairwise_distances,
        vocabulary.feed_word_distances,
    ],
)
def test_pairwise_jobs_avoid_cross_joins(plan_of, small_blocks, job):
    plan = plan_of(job)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "job", [centers.k_center_traversal, diversity.diversity_matching]
)
def test_partitioned_jobs_avoid_single_partition_windows(
    spark, blocked_dir, all_plans_of, job
):
    plans = all_plans_of(job(spark, blocked_dir, k=24))
    assert "shrink_partition" in plans
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plans)
    assert "NestedLoop" not in plans and "Cartesian" not in plans


@pytest.mark.parametrize(
    "job",
    [
        shortlists.pairwise_distances,
        shortlists.shortlist_diversity_scores,
        shortlists.diversify_shortlists,
    ],
)
def test_shortlist_jobs_use_arrow_batches_instead_of_grouped_map(plan_of, job):
    plan = plan_of(job)
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_checkpoint_dir_is_required_on_a_cluster(spark):
    assert require_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        require_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
