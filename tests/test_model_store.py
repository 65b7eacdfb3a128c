from pathlib import Path

import pytest

from meeplemill.operators.als import AlsSettings
from meeplemill.plans import training
from tests import brute_force


def test_model_training_promotion_and_rollback(spark, awkward_dir):
    settings = AlsSettings(factors=4, iterations=1)
    split = brute_force.Split(awkward_dir)
    steps = training.promote_model_versions(spark, awkward_dir, settings).collect()
    expected_scaled = 1, "scaled", (split.strengths > 0).sum(), len(split.games)
    expected_binary = 2, "binary", (split.strengths >= 0.7).sum(), len(split.games)
    assert [step[:6] for step in steps] == [
        (1, 1, *expected_scaled),
        (2, 2, *expected_scaled),
        (3, 2, *expected_binary),
        (4, 2, *expected_scaled),
    ]
    assert [step.rmse for step in steps] == pytest.approx(
        [step.logged_rmse for step in steps]
    )
    assert steps[0][-2:] == steps[1][-2:] == steps[3][-2:] != steps[2][-2:]
