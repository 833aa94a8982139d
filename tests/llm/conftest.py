"""Fixtures for small document tables. All text in these tests is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document row host digest line place kept node count leads removed ids start length offset "
    "sequence_id secrets section first _salt"
).split()


@pytest.fixture
def documents(frame):
    """Return a factory that builds documents from (id, text) pairs and adds conflicting columns."""

    def make_documents(rows):
        df = frame("doc_id bigint, text string", rows)
        return df.withColumns({name: lit(name) for name in CLASHING_NAMES})

    return make_documents


@pytest.fixture
def hot_groups(any_join_strategy, monkeypatch):
    """Run a test with each join strategy, salting any group with more than two rows."""
    monkeypatch.setattr("eventloom.llm.groups.ROWS_PER_SALT", 2)
