"""Extract the market factor as the first principal component of daily returns.

The return matrix has one column per company and one row per date. The number of companies is
unbounded while the calendar limits the number of dates, so the leading singular vector is computed
in the date dimension. Each task multiplies its companies' series by a block of date vectors, and
Spark sums the partial products.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from pricelake.operators.closes import to_return_matrix, return_series
from pricelake.session import cached, checkpoint_reliably

# Maximum number of elements in a block of date vectors. With up to about 1,400 dates a single
# block spans them all, and one pass over the data gives the exact result.
BLOCK_ELEMENTS = 2_000_000

_TOLERANCE = 1e-11
_MAX_PASSES = 500


def market_factor_loadings(
    closes: DataFrame, min_returns: int = 60, block_numbers: int = BLOCK_ELEMENTS
) -> DataFrame:
    """Return each company's ``loading`` on the first principal component of standardised returns.

    The loadings have unit norm and a positive sum. ``explained_share`` is the explained variance
    ratio. Missing returns are imputed with the company's mean.
    """
    non_constant = return_series(closes, min_returns).where(
        "array_min(returns) < array_max(returns)"
    )
    with cached(non_constant) as series:
        all_days = series.select(explode("days").alias("day")).distinct()
        days = np.sort([row.day for row in all_days.collect()])
        if not days.size:
            null_double = lit(None).cast("double")
            empty_df = series.select("company", "return_count")
            return empty_df.withColumns(
                {"loading": null_double, "explained_share": null_double}
            )

        width = min(len(days), max(1, block_numbers // len(days)))
        variance, factor = _leading_eigenpair(
            lambda block: _gram_product(series, days, block), len(days), width
        )

        def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                loadings = (
                    _standardise_returns(batch, days) @ factor / np.sqrt(variance)
                )
                yield batch[["company", "return_count"]].assign(loading=loadings)

        schema = "company string, return_count bigint, loading double"
        projected = checkpoint_reliably(series.mapInPandas(project, schema))

    # Standardised returns have a mean square of 1, so the total variance equals their count.
    loading_sum, total = projected.agg(F.sum("loading"), F.sum("return_count")).first()
    loading = -col("loading") if loading_sum < 0 else col("loading")
    return projected.withColumns(
        {"loading": loading, "explained_share": lit(variance / total)}
    )


def _standardise_returns(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    z_scores = series.returns.map(
        lambda returns: (returns - returns.mean()) / returns.std()
    )
    return to_return_matrix(series.assign(returns=z_scores), days)


def _gram_product(series: DataFrame, days: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Multiply the date-by-date Gram matrix by ``block`` in one pass over the companies."""
    broadcast_block = series.sparkSession.sparkContext.broadcast(block)

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrices = (_standardise_returns(batch, days) for batch in batches)
        product = sum(
            matrix.T @ (matrix @ broadcast_block.value) for matrix in matrices
        )
        if np.ndim(product):
            yield pd.DataFrame({"day": days, "part": list(product)})

    partial_products = series.mapInPandas(
        multiply_partition, "day int, part array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total")
    totals = partial_products.groupBy("day").agg(total).toArrow().sort_by("day")
    broadcast_block.unpersist()
    return np.stack(totals["total"].to_numpy())


def _leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, width: int
) -> tuple[float, np.ndarray]:
    """Find the leading eigenpair of a symmetric matrix by matrix-free restarted block Lanczos."""
    rng = np.random.default_rng(0)
    basis = (
        np.eye(size)
        if width == size
        else np.linalg.qr(rng.normal(size=(size, width)))[0]
    )
    product = multiply(basis)
    for _ in range(_MAX_PASSES):
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        eigvals = eigvals[::-1][: 2 * width]
        top_eigvecs = eigvecs[:, ::-1][:, : 2 * width]
        basis = basis @ top_eigvecs
        product = product @ top_eigvecs
        residuals = product - basis * eigvals
        if np.linalg.norm(residuals[:, 0]) <= _TOLERANCE * eigvals[0]:
            return float(eigvals[0]), basis[:, 0]
        new_block = np.linalg.qr(np.hstack([basis, residuals[:, :width]]))[0][
            :, len(eigvals) :
        ]
        basis = np.hstack([basis, new_block])
        product = np.hstack([product, multiply(new_block)])
    raise ArithmeticError(
        f"the leading factor did not converge in {_MAX_PASSES} passes"
    )
