"""Queries that run the corpus operators on a dataset directory with production settings.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Where a result, or its exactly reproducible columns, can be expressed in SQL, the query is followed
by a DuckDB reference query.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline_outer,
    isnotnull,
    lit,
    octet_length,
)

from pricelake.llm.decontamination import with_overlaps
from pricelake.llm.language_model import score_texts, train_ngram_model
from pricelake.llm.mixing import MixSettings, cyclic_weights, plan_mix
from pricelake.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from pricelake.llm.passages import get_first_occurrences, find_repeated_passages
from pricelake.llm.quality_classifier import score_quality
from pricelake.llm.quality_rules import classify_by_rules
from pricelake.llm.sharding import assign_shards
from pricelake.llm.web_archive import archive_pages, describe_records, restore_records
from pricelake.llm.words import WORD_PATTERN
from pricelake.session import new_scratch_path, stored

NUM_SHARDS = 16
MIX = MixSettings(cyclic_weights((5, 2, 1)), budget=1.5, max_repeats=2)

_WORDS = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"
_LOWER_WORDS = (
    "regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
    f"'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}')"
)


def _ngrams_sql(table: str, ngram_size: int) -> str:
    """Return SQL for the n-gram (``run``) of up to ``ngram_size`` words at each position of ``w``."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER along" for offset in range(ngram_size)
    )
    return f"""
    SELECT doc_id, i, n, concat_ws(' ', {lead_exprs}) AS run
    FROM (
        SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM {table}
    )
    WINDOW along AS (PARTITION BY doc_id ORDER BY i)"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the co-trained classifiers and flag whether to keep it."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs_df, labels_df).select(
        "doc_id", "kept", "score", "content_score", "metadata_score"
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of passages of at least 50 words that appear in multiple documents.

    ``source_doc_id`` is the earlier document's ID for a copy, and equals ``doc_id`` for an original.
    """
    passages_df = stored(
        find_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    )
    copies_df = passages_df.withColumns(
        {"source_doc_id": col("source_id"), "role": lit("copy")}
    )
    originals_df = get_first_occurrences(passages_df).withColumns(
        {"source_doc_id": col("doc_id"), "role": lit("original")}
    )
    occurrences_df = copies_df.unionByName(originals_df, allowMissingColumns=True)
    return occurrences_df.select(
        "doc_id", "source_doc_id", "role", "start_byte", "end_byte", "similarity"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs_df, SimilaritySettings(shingle_words=3, percent=85)
    )


SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_LOWER_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, run AS shingle FROM ({_ngrams_sql("words", 3)}) WHERE i = 1 OR i + 2 <= n
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM words
    UNION SELECT doc_id, b FROM reach JOIN links ON reached = a
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document using the base rules and a decision list learned from the labels."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classify_by_rules(docs_df, labels_df).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


TEXT_STATISTICS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS w,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM documents
),
repeats AS (
    SELECT doc_id, i FROM ({_ngrams_sql("split", 8)}) WHERE i + 7 <= n
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 8)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards whose row counts differ by at most one."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded_df = assign_shards(stored(doc_stats_df), NUM_SHARDS)
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document spans that match 13 tokens of a benchmark item with at most two substitutions."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    overlaps_df = with_overlaps(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlaps_df.select("doc_id", inline_outer("overlaps")).filter(
        isnotnull("n_tokens")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model with 20% of the documents held out, then score all documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_ngram_model(docs_df.filter(~is_held_out))
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix at 150% of the corpus size, with source weights cycling through 5, 2 and 1."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared scratch storage, then read back and describe the records."""
    archive_dir = new_scratch_path(spark)
    archive_pages(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(timezone.utc),
    )
    return describe_records(restore_records(spark, archive_dir))


RESPONSES_AND_REVISITS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    if(page_id = first, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first
    FROM pages
)
"""
