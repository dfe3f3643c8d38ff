"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def no_broadcasts(settings, monkeypatch):
    """Disable size-based broadcasts so that joins use the code path for large corpora."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cropledger.llm.frames.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("cropledger.llm.containment_join._BROADCAST_PREFIX_TOKENS", -1)


@pytest.fixture(scope="session")
def small_folder(data_dir) -> str:
    return str(data_dir / "sf0.001")
