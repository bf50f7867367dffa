"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "\n\nblank lines.\n\n\nblank lines.\n",
    "no\u00a0break and\u2003wide spaces, a \x1c separator and a \x85 next line",
    "🌴 émoji Ünïcode İstanbul ΣΊΣΥΦΟΣ 漢字かな 🌴",
    "\ufeffbyte order mark, a null \x00 and \x00\x00 nulls",
    "x" * 5000,
    "la " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate words from random syllables, so that texts are unlikely to share n-grams by chance."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def generate_sentence(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed)) + "."


def documents(
    rows: list[tuple[int | None, str | None]], id_column: str = "doc_id"
) -> DataFrame:
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return SparkSession.active().createDataFrame(table)


def documents_from_texts(texts: list[str | None]) -> DataFrame:
    return documents(list(enumerate(texts)))


def in_order(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[id_column] is None, row[id_column]),
    )


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return [tuple(row.values()) for row in table.to_pylist()]


def remove_spans(text: str | None, spans: list[dict]) -> str:
    removed_offsets = {
        offset for span in spans for offset in range(span["start"], span["end"])
    }
    return "".join(
        character
        for offset, character in enumerate(text or "")
        if offset not in removed_offsets
    )
