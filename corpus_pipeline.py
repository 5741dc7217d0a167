"""Pipeline that turns raw documents into balanced training shards.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and returns
the documents for the next stage. The final stage adds the ``shard`` and ``slot`` columns.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.decontamination import drop_contaminated
from pricelake.llm.mixing import mix_sources
from pricelake.llm.near_duplicates import drop_near_duplicates
from pricelake.llm.quality_classifier import drop_low_quality
from pricelake.llm.queries import MIX, NUM_SHARDS, read_corpus_table
from pricelake.llm.sharding import assign_shards
from pricelake.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and blank texts."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80%, keeping the smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to twice to approximate each source's target share of words."""
    return mix_sources(docs, MIX)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique slot in one of the evenly sized shards."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_target_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
