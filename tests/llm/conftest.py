"""The test corpora are small, so every test in this package runs with few shuffle partitions."""

import pytest


@pytest.fixture(autouse=True)
def small_shuffles(few_partitions):
    yield
