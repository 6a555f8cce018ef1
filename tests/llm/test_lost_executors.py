"""Test that the corpus queries and the pipeline return the same rows despite executor loss."""

import os

import pytest

import corpus_pipeline
from hertzline.llm import queries
from tests.lost_executors import run_with_executor_loss

QUERIES = {
    "shards": queries.balanced_shards,
    "pipeline": corpus_pipeline.run,
    "components": queries.near_duplicate_components,
    "passages": queries.repeated_passages,
    "languages": queries.predicted_languages,
    "packing": queries.packed_pieces,
    "records": queries.token_records,
    "search": queries.nearest_vectors,
    "mix": queries.source_mix,
}


@pytest.fixture(scope="module")
def trial(tmp_path_factory):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return run_with_executor_loss(
        QUERIES, data_dir, str(tmp_path_factory.mktemp("losses"))
    )


def test_executor_loss_causes_fetch_failures(trial):
    assert trial.failed_fetches > 0


@pytest.mark.parametrize("name", QUERIES)
def test_executor_loss_does_not_change_results(trial, name):
    assert trial.undisturbed[name]
    assert sorted(map(repr, trial.disturbed[name])) == sorted(
        map(repr, trial.undisturbed[name])
    )
