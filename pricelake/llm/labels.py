"""Draw bounded samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows that have a 0/1 label, adding a boolean ``is_good`` column.

    Sampling uses a hash of ``doc_id``, so it is deterministic. Null labels and null ids are
    ignored. Multiple labels for an id are resolved by majority vote, and ties are excluded. Rows
    are deduplicated by id, keeping the first in struct sort order.
    """
    votes = labels.groupBy("doc_id").agg(avg(col(label_col).cast("int")).alias("vote"))
    sampled_labels = (
        votes.filter(col("vote") != 0.5)
        .join(df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id", (col("vote") > 0.5).alias("is_good"))
    )
    examples = df.join(broadcast(sampled_labels), "doc_id")
    return (
        examples.groupBy("doc_id").agg(F.min(struct("*")).alias("row")).select("row.*")
    )
