"""Fixtures for the corpus tests."""

from __future__ import annotations

from functools import partial

import pytest

from tastefit.llm.batches import BATCH_SETTINGS
from tests.llm.samples import documents
from tests.support import settings


@pytest.fixture
def docs_of(spark):
    """Yield a document DataFrame factory, with a small batch size to force many batches per task."""
    with settings(spark, dict.fromkeys(BATCH_SETTINGS, "20000")):
        yield partial(documents, spark)
