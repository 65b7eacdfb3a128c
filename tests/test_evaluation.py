import math
from dataclasses import replace

import numpy as np
import pytest

from meeplemill.operators.als import AlsSettings
from meeplemill.plans import training
from meeplemill.sources.tables import read_table
from tests import brute_force
from tests.support import collect_sorted_rows

# These tests check metric calculations regardless of model quality, so two iterations suffice.
SETTINGS = AlsSettings(iterations=2)


@pytest.fixture(scope="module")
def split(awkward_dir):
    return brute_force.Split(awkward_dir)


@pytest.fixture(scope="module")
def catalog(awkward_dir):
    return brute_force.Catalog(awkward_dir)


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return (
        model_dir,
        training.train_recommender(spark, awkward_dir, model_dir, SETTINGS).first(),
    )


def test_model_outperforms_popularity_baseline_on_held_out_ratings(spark, sample_dir):
    model_metrics = training.eval_precision_at_10(spark, sample_dir).first()
    for baseline in brute_force.run_reference_sql(
        "eval_popularity_baseline", sample_dir
    ):
        assert model_metrics.users == baseline["users"]
        assert model_metrics.hits > baseline["hits"]


def test_empty_tables_produce_zero_counts_and_null_ratios(spark, empty_dir):
    assert collect_sorted_rows(training.eval_cold_start(spark, empty_dir)) == [
        (1, 0, 0, None),
        (2, 0, 0, None),
    ]
    report_df = training.train_recommender(spark, empty_dir, settings=SETTINGS)
    assert collect_sorted_rows(report_df) == [(*[0] * 7, 3, None, None)]
