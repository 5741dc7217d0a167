"""Small synthetic test corpora and pure-Python reference implementations of the text rules."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One Two",
    "ÉÜ 株 x \U0001d400 y \x00 \x1f",
    "line\n\nline\nline \n \n \nline\r\nline\r",
    "a " * 3000,
    "x" * 100_000,
]

# Possible input column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "name",
        "kept",
        "score",
        "size",
        "lot",
        "copies",
        "rank",
        "arc",
        "node",
        "tokens",
    ),
    *(
        "row_hash",
        "text_key",
        "n_words",
        "component_id",
        "overlaps",
        "doc",
        "with.dot",
        "col",
    ),
]

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def make_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def generate_words(seed, length):
    """Generate random words; different seeds are very unlikely to share a multi-word n-gram."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(length)]


def replace_words(words, positions, prefix="new"):
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def make_documents_df(spark, texts, sources=None):
    """Build a documents DataFrame from texts or word lists, in ID order or as (id, text) pairs."""
    rows = []
    for i, item in enumerate(texts):
        doc_id, text = item if isinstance(item, tuple) else (i, item)
        text = " ".join(text) if isinstance(text, list) else text
        rows.append(
            (doc_id, text, "en", sources[i] if sources else "web", len(text or ""))
        )
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df):
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def run_corpus_sql(data_dir, query):
    """Run DuckDB SQL over the corpus tables; return the column names and the rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def fetch_rows(data_dir, query):
    return run_corpus_sql(data_dir, query)[1]
