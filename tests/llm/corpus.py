"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc row key page words lines marks salt size draw slot shard spans labels score predicted "
    "statistics n_words n_removed depleted fingerprint lang_pred offset part node kept a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random words of two to six letters each."""
    rng = random.Random(seed)
    numbers = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join("netaosiruh"[int(d)] for d in f"{n * n % 999983:02d}") for n in numbers
    )


def documents(rows) -> pa.Table:
    """Build a documents table from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        {"lang": "en", "source": "web", **dict(zip(DOCUMENTS.names, row))}
        for row in rows
    ]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return pa.Table.from_pylist(records, DOCUMENTS)


def make_edge_case_documents() -> pa.Table:
    """Cover nulls in every column, blank and very long texts, and duplicate texts, rows and ids."""
    passage = generate_text(1, 70)
    return documents(
        [
            (0, None),
            (1, ""),
            (2, " \t\r\n\x0b\x0c"),
            (3, "one"),
            (4, "Two  WORDS\n"),
            (
                5,
                f"  {generate_text(2, 30)}\n{passage}\n{generate_text(3, 30)} ",
                None,
                None,
            ),
            (6, f"{generate_text(4, 10)}\t{passage}", "en", None),
            (7, generate_text(5, 60)),
            (7, generate_text(5, 60)),
            (8, generate_text(5, 60), "en", "books"),
            (9, generate_text(6, 55), "en", "books"),
            (9, generate_text(7, 80), None, "Books"),
            (None, f"{passage} {generate_text(8, 20)}"),
            (None, None, None, None),
            (10, generate_text(9, 30_000), "en", "\U0001f600"),
            (11, "again " * 3000, "en", "￿"),
            (12, "x" * 20_000, "en", ""),
            (13, "É é é \x1c İ ΑΣ \U0001f600 \x00 it's <|endoftext|> 12,5 #$ a|b"),
            (14, "12 + 34 = 46"),
            (
                15,
                "same line\nsame line\n\n \nsame line \nMIT-License; mit\nlicense émit license",
            ),
            (-(2**63), generate_text(10, 52)),
            (2**63 - 1, generate_text(10, 52) + " more"),
        ]
    )


def write_corpus(output_dir: Path, docs: pa.Table, labels=()) -> str:
    pq.write_table(docs, output_dir / "documents.parquet")
    records = [dict(zip(LABELS.names, row)) for row in labels]
    pq.write_table(pa.Table.from_pylist(records, LABELS), output_dir / "labels.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in extra_columns})


def assert_extra_columns_preserved(result_df: DataFrame, replaced: set[str]) -> None:
    """Assert that each conflicting column appears once and only those in ``replaced`` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {
        name for name in CONFLICTING_COLUMN_NAMES if row[name] != "mine"
    } == replaced
