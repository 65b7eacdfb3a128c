import os

import pytest
from hypothesis import settings

# Disable deadlines to avoid flakiness under load, and derandomize so failures are reproducible.
settings.register_profile("corpus", deadline=None, derandomize=True, database=None)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to sample tables with enough labels for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
