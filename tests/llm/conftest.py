"""Fixtures for the corpus tests."""

import pytest

from tillvine.llm import tally


@pytest.fixture
def with_relays(monkeypatch: pytest.MonkeyPatch) -> None:
    """Route lookups through relays even with only a few blocks, as for a terabyte-scale corpus."""
    monkeypatch.setattr(tally, "_MAX_DIRECT_BLOCKS", 1)
