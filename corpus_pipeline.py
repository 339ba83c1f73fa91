"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents`` and ``labels`` tables. Each stage's output is written to
Parquet and read back, so it can be inspected and an interrupted run can resume after the last
completed stage. The command finishes by writing the padded token ``sequences``.

Every stage except the last preserves its input columns, regardless of their names. All stages
process texts of any length without truncation and return an empty table for empty input.
"""

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.llm.mixing import cyclic_weights, mix_sources, apply_mix_plan
from tallyspan.llm.packing import assemble_sequences, pack_with_checksums
from tallyspan.llm.quality import fit_discriminant, score_quality, with_statistics
from tallyspan.llm.simhash import drop_near_duplicates
from tallyspan.llm.substrings import remove_repeated_passages
from tallyspan.sources.folders import VersionedFolder, require_checkpoint_dir

logger = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the training split of the labels.

    Predictions depend only on the text, so duplicate rows are kept or dropped together. Null text
    is scored as an empty string. If there are no labels, all rows are kept.
    """
    require_checkpoint_dir(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    training_labels = labels.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    features = with_statistics(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    # Fitting and scoring both use the features, which cost far more to recompute than to store.
    features = features.drop("text").checkpoint()
    model = fit_discriminant(features, training_labels)
    return (
        score_quality(features, model).filter(F.col("predicted") == 1).select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document, dropping documents that lose every word.

    Earlier means a smaller id, so duplicate rows do not affect each other. Null texts are kept.
    """
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        cleaned = cleaned.withColumn("row", F.col("row").withField("n_chars", n_chars))
    filtered = cleaned.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return filtered.select("row.*", "text").to(docs.schema.toNullable())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in mix order, with one row per selection and at most two per document.

    Duplicate rows count as separate documents. Texts with no words are never selected.
    """
    mixed = apply_mix_plan(docs, mix_sources(docs, cyclic_weights(docs)))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return mixed


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments. Each copy of an upsampled document is packed."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def join_sequences(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of padded token ids for each sequence, with its document boundaries."""
    return assemble_sequences(pieces)


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[tuple[str, Callable]] = STAGES,
) -> DataFrame:
    """Run the stages on ``documents`` and return the output of the last stage.

    Each stage writes a ``rows`` table to a versioned subdirectory of ``output_dir``, which defaults
    to a new directory under ``spark.checkpoint.dir``. The run resumes from the first incomplete
    stage, so use a new directory for new input.
    """
    output_dir = (
        output_dir or f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    is_resuming = True
    for name, stage in stages:
        output = VersionedFolder(spark, f"{output_dir}/{name}")
        is_resuming = is_resuming and output.current() is not None
        if not is_resuming:
            with output.new_version() as version_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{version_dir}/rows")
        logger.info("%s is in %s/rows", name, output.current())
        docs = spark.read.parquet(f"{output.current()}/rows")
    return docs


def write_training_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Run all stages, then assemble, write and return the training sequences."""
    return run(spark, sf_dir, output_dir, [*STAGES, ("sequences", join_sequences)])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    logging.basicConfig(level=logging.INFO)
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    write_training_sequences(session, arguments.data_dir, arguments.output_dir)
