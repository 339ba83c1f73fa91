"""Tests that each deterministic job returns the same rows as its reference SQL query."""

import pytest

from tallyspan.plans import (
    classes,
    counting_sql,
    vocabulary,
    words,
)
from tallyspan.sources import loaders
from tallyspan.sources import sql as loader_sql
from tallyspan.streaming import counts as count_streams
from tallyspan.streaming import sql as stream_sql
from tests.comparing import assert_same_rows, run_sql

COUNTING_JOBS = {
    loaders.load_class_lines: loader_sql.CLASS_LINE_PARSE_RESULTS,
    loaders.load_point_lines: loader_sql.POINT_LINE_PARSE_RESULTS,
    loaders.validate_vectors: loader_sql.VECTOR_STATUS_PER_DAY,
    loaders.export_vector_files: loader_sql.VECTOR_PROFILE,
    words.word_report_job: counting_sql.WORD_REPORT,
    words.tokenize_documents: counting_sql.WORD_POSITIONS,
    words.document_term_counts: counting_sql.DOCUMENT_TERM_COUNTS,
    words.document_word_summary: counting_sql.DOCUMENT_WORD_SUMMARY,
    words.word_counts: counting_sql.WORD_COUNTS,
    words.merge_daily_word_counts: counting_sql.FEED_WORD_COUNTS,
    vocabulary.ranked_vocabulary: counting_sql.RANKED_VOCABULARY,
    vocabulary.top_words_per_feed: counting_sql.TOP_WORDS_PER_FEED,
    vocabulary.feed_vocabulary_report: counting_sql.FEED_VOCABULARY,
    vocabulary.word_length_histogram: counting_sql.WORD_LENGTH_HISTOGRAM,
    vocabulary.vocabulary_growth: counting_sql.VOCABULARY_GROWTH,
    vocabulary.feed_word_distances: counting_sql.FEED_WORD_DISTANCES,
    classes.class_counts_without_key: counting_sql.CLASS_SHARES_WITHOUT_KEY,
    classes.class_counts_by_id_bucket: counting_sql.CLASS_COUNTS_BY_ID_BUCKET,
    classes.conflicting_item_classes: counting_sql.CONFLICTING_ITEMS,
    classes.top_class_per_depot_day: counting_sql.TOP_SERVICE_PER_DEPOT_DAY,
    classes.upsert_class_counts: counting_sql.CURRENT_CLASS_COUNTS,
    classes.bucket_skew_report: counting_sql.BUCKET_SKEW,
    count_streams.stream_word_counts: stream_sql.RUNNING_WORD_COUNTS,
    count_streams.stream_class_report: stream_sql.DAILY_CLASS_REPORT,
    count_streams.stream_hourly_service_counts: stream_sql.HOURLY_SERVICE_COUNTS,
}


@pytest.mark.parametrize(
    "data_dir", ["sample", "odd", "single", "empty"], indirect=True
)
@pytest.mark.parametrize("job", COUNTING_JOBS, ids=lambda job: job.__name__)
def test_counting_job_matches_sql(spark, job, data_dir):
    assert_same_rows(job(spark, data_dir), run_sql(COUNTING_JOBS[job], data_dir))
