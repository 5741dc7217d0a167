"""Test a task's peak memory when correlating full blocks of companies, using synthetic prices."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa

from pricelake.analytics import correlation


def test_packs_and_correlates_full_block_in_bounded_memory():
    num_companies = correlation.COMPANIES_PER_BLOCK - 1
    num_days = 400
    prices = np.random.default_rng(1).integers(100, 200, (num_companies, num_days))
    prices[[7, 1700, num_companies - 1]] = prices[3]
    day_indices = np.tile(np.arange(num_days, dtype=np.int32), num_companies)
    points = pa.StructArray.from_arrays(
        [day_indices, prices.ravel()], ["day", "close_price"]
    )
    series = {
        "company": list(map(str, range(num_companies))),
        "points": pa.ListArray.from_arrays(
            np.arange(num_companies + 1) * num_days, points
        ),
        "block": [0] * num_companies,
    }

    def get_company_pairs(names, edges):
        return [names.take(edges.first), names.take(edges.second)]

    with mock.patch.object(correlation, "block_pairs") as mock_block_pairs:
        correlation._map_correlation_edges(
            None, 60, 0.8, num_companies, get_company_pairs, "a string, b string"
        )
    compare_blocks = mock_block_pairs.return_value.mapInArrow.call_args.args[0]

    tracemalloc.start()
    try:
        block = next(
            correlation._pack_block([pa.record_batch(series)])
        ).to_struct_array()
        result_batches = list(
            compare_blocks([pa.record_batch({"left": block, "right": block})])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    pairs = sorted(
        (int(row["a"]), int(row["b"]))
        for batch in result_batches
        for row in batch.to_pylist()
    )
    assert pairs == [(3, 7), (3, 1700), (3, 3998), (7, 1700), (7, 3998), (1700, 3998)]
    assert peak_bytes < 5 * prices.nbytes
