"""Small test corpora. All texts, including any PII and credentials, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import create_report_frame

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = "a b copies count digest draw group kept pattern rest row score seed shard size wanted _lot odd.name".split()

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_report_frame(spark, enumerate(texts), "doc_id long, text string")


def edge_case_documents() -> list[tuple[int | None, str | None, str | None]]:
    """Return (doc_id, text, source) rows with nulls, blanks, ties, duplicates, extreme ids and very long texts."""
    rng = Random(1)
    base_text = random_text(rng, 300)
    long_text = random_text(rng, 40_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE",
        "two words",
        "\x00",
        "😀 漢字 É é",
        "<|endoftext|>  it's\r\n",
    ]
    texts += [
        base_text,
        base_text,
        base_text.upper(),
        replace_random_words(rng, base_text, 2),
        long_text,
        replace_random_words(rng, long_text, 50),
        "a" * 300_000,
    ]
    texts += [
        "é😀 ann@example.org, 10.0.0.1, 4111 1111 1111 1111, +1 (555) 010-0199",
        "😀 TOKEN = 'abcdefgh12'",
    ]
    texts += [
        "1" * 100_000,
        *(random_text(rng, rng.randint(3, 200)) for _ in range(60)),
    ]
    rows = [
        (doc_id, text, rng.choice(["web", "web", "Web", "é", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[30],
        rows[30],
        rows[17],
        (None, "no id", "web"),
        (None, base_text, None),
    ]
    return [*rows, (-(2**63) + 1, "lowest id", "web"), (2**63 - 1, base_text, "web")]


def write_corpus(output_dir: Path, rows: Sequence[tuple]) -> str:
    """Write the documents, pages and (partly null) labels tables, each with extra columns, and return the directory."""
    ids, texts, sources = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(["int64", "utf8", "utf8"])
    )
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    toxic_labels = pa.array(
        [{5: 1, 6: None}.get(row[0], 0) for row in rows], pa.int32()
    )
    tables = {
        "documents": {"doc_id": ids, "text": texts, "source": sources, **extra_columns},
        "pages": {"page_id": ids, "url": sources, "html": texts, **extra_columns},
        "labels": {"doc_id": ids, "toxic": toxic_labels, **extra_columns},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
