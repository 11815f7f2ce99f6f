"""Fixtures for the corpus operators."""

import pytest

from steadydose.session import session_settings
from tests.support import LARGE_DATA_CONF


@pytest.fixture
def as_if_large(spark):
    """Simulate large data: disable automatic broadcast joins and salt keys with just ten rows."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield
