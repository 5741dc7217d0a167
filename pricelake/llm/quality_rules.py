"""Filter documents on text statistics, using two base rules followed by rules learned from labels."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from pricelake.llm.decision_lists import DecisionList, learn_decision_list
from pricelake.llm.labels import sample_labelled_rows
from pricelake.llm.words import TokenizedTexts, slice_text_batches
from pricelake.session import stored

REPEAT_WINDOW = 8

# Byte values included in each count. Skip UTF-8 continuation bytes so each character counts once.
_COUNTED_BYTES = {
    "word_chars": sorted({*range(256)} - {*b" \t\n\v\f\r", *range(0x80, 0xC0)}),
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(ascii_uppercase.encode()),
    "n_digits": list(digits.encode()),
    "n_punctuation": list(punctuation.encode()),
}
_COUNT_COLUMNS = [
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_dup_words",
    "n_repeat_words",
]

# Ratio features available to the rules, as (numerator, denominator) columns.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "line_length": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "dup_word_share": ("n_dup_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class RuleSettings:
    """Base rule thresholds, plus the label column and maximum sample size for rule learning."""

    min_words: int = 20
    max_repeat_percent: int = 30
    label: str = "quality"
    max_labelled: int = 100_000

    def base_failed(self) -> Column:
        """Return a predicate that is true for documents that are too short or too repetitive."""
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def classify_by_rules(
    docs_df: DataFrame, labels_df: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Learn a decision list from ``labels_df`` (``doc_id`` and a 0/1 label) and classify each row.

    Returns the `compute_text_statistics` columns, ``base_failed``, ``kept`` and the deciding
    ``rule``. Null or blank text has zero counts and fails the base rules. Rows with null or
    duplicate IDs are classified independently. If there are no labels, only the base rules apply.
    Other columns are ignored, and empty input produces an empty result.
    """
    stats_df = stored(compute_text_statistics(docs_df))
    return apply_rules(stats_df, learn_rules(stats_df, labels_df, settings), settings)


def learn_rules(
    stats_df: DataFrame, labels_df: DataFrame, settings: RuleSettings
) -> DecisionList:
    """Learn a decision list from the labelled documents that pass the base rules."""
    passing_df = stats_df.filter(~settings.base_failed()).select(
        "doc_id", "n_words", *_RATIOS
    )
    sample_df = sample_labelled_rows(
        passing_df, labels_df, settings.label, settings.max_labelled
    )
    examples = (
        sample_df.withColumn("draw", xxhash64("doc_id")).toArrow().sort_by("draw")
    )
    features = {name: examples[name].to_numpy() for name in ["n_words", *_RATIOS]}
    return learn_decision_list(features, examples["is_good"].to_numpy().astype(bool))


def apply_rules(
    stats_df: DataFrame, rules: DecisionList, settings: RuleSettings
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule`` columns to the text statistics of any corpus."""
    base_failed = settings.base_failed()
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(),
            "rule": when(base_failed, "base").otherwise(rules.reason()),
        }
    )


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Compute word, character and repetition counts and ratios over each document's full text.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines.
    ``n_dup_lines`` and ``n_dup_words`` count duplicates, excluding the first occurrence.
    ``n_repeat_words`` counts words covered by any `REPEAT_WINDOW`-word n-gram that occurs more
    than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in ["doc_id", *_COUNT_COLUMNS])
    counts_df = docs_df.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        _compute_text_counts, schema
    )
    return counts_df.withColumns(
        {
            name: col(num) / greatest(denom, lit(1))
            for name, (num, denom) in _RATIOS.items()
        }
    )


def _compute_text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        byte_counts, lines, unigrams = words.byte_counts(), words.lines(), words.runs(1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                **{
                    name: byte_counts[:, values].sum(1)
                    for name, values in _COUNTED_BYTES.items()
                },
                "n_lines": words.per_text(lines.owners),
                "n_dup_lines": words.per_text(lines.owners[lines.repeated()]),
                "n_dup_words": words.per_text(unigrams.owners[unigrams.repeated()]),
                "n_repeat_words": words.per_text(
                    unigrams.owners[_in_repeated_window(words)]
                ),
            }
        )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    windows = words.runs(REPEAT_WINDOW)
    repeat_starts = windows.firsts[windows.repeated(first_too=True)]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered
