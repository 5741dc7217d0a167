"""Test that corpus jobs return the same rows despite repeated loss of shuffle output and caches."""

import pytest

import corpus_pipeline
from pricelake.llm import queries
from tests.losses import losing_executor_state
from tests.support import assert_same_rows, require_dataset_dir

JOBS = [
    corpus_pipeline.run,
    queries.shared_passages,
    queries.rule_verdicts,
    queries.language_model_scores,
    queries.archived_pages,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_executor_state_loss_does_not_change_results(spark, job):
    data_dir = require_dataset_dir("sf0.001")
    with losing_executor_state(spark, every=3) as lost_state:
        rows = job(spark, data_dir).collect()
    assert rows and lost_state.shuffles
    assert_same_rows(rows, job(spark, data_dir).collect())
