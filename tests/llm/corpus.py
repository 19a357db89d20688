"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fundsieve.definitions import build_definition_query
from fundsieve.sources.tables import create_literal_df

ENGLISH_SYLLABLES = "th er an in re on nd ou ing tion the of".split()
GERMAN_SYLLABLES = "sch ein ung keit ä ü ß ge ber ich der und".split()


def generate_text(
    n_words: int, seed: int, syllables: list[str] = ENGLISH_SYLLABLES
) -> str:
    """Generate text from random pseudo-words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


ARTICLE = generate_text(2000, seed=1)
# Dummy test value, not a real credential.
SECRET = "0123456789abcdef0123"

# Null, empty and very long texts; null and duplicate IDs and rows; ties; exact and near duplicates.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "en"),
    (4, "12345 !!!", "de"),
    (5, "a b", "en"),
    (6, "a\tb", "en"),
    (7, "ab", "en"),
    (8, "a\xa0b", "en"),
    (9, ARTICLE, "en"),
    (10, ARTICLE.replace(" ", "  ", 3), None),
    (11, ARTICLE.upper(), "en"),
    (12, f"{ARTICLE} more", "en"),
    (13, generate_text(60_000, seed=2), "en"),
    (14, "Ünï 😀 <|endoftext|> \0 İı 漢字 it's\n\n  x", "de"),
    *[(15, generate_text(50, seed=3), "en")] * 3,
    (16, generate_text(40, seed=4), "en"),
    (16, generate_text(40, seed=5), "en"),
    (None, generate_text(30, seed=6), "en"),
    (None, generate_text(40, seed=4), "en"),
    (-(2**63), f'{generate_text(30, seed=7)} token = "{SECRET}" end', "en"),
    *[(20 + n, generate_text(80, 10 + n, GERMAN_SYLLABLES), "de") for n in range(8)],
]


def write_documents(data_dir, rows: list[tuple]) -> str:
    """Write (ID, text, language) rows as the ``documents`` table in ``data_dir``."""
    ids, texts, languages = ([row[n] for row in rows] for n in range(3))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages, pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    # Add columns whose names collide with the operators' internal columns.
    colliding_names = (
        "row row_key kept digest fingerprint node shard slot id found _hash".split()
    )
    columns |= dict.fromkeys(colliding_names, pa.array(["x"] * len(rows), pa.string()))
    pq.write_table(pa.table(columns), f"{data_dir}/documents.parquet")
    return str(data_dir)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with IDs starting at 0."""
    return create_literal_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def read_document_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Return each document's ID and text, replacing null text with an empty string."""
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    return [(doc_id, text or "") for doc_id, text in rows]


def run_reference_sql(data_dir: str, name: str) -> list[tuple]:
    """Run a job's SQL definition in DuckDB against the documents in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.sql(build_definition_query(name)).fetchall()
