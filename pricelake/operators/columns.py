"""Add expensive columns without re-evaluating their expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once regardless of downstream use.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same
    string once per condition. Wrapping the expressions in a generator prevents this.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_columns, inline(array(values)))
