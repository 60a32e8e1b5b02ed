from __future__ import annotations

from random import Random

import pytest

from weighbridge.llm import batches


@pytest.fixture
def random() -> Random:
    return Random(7)


@pytest.fixture
def tiny_batches(monkeypatch: pytest.MonkeyPatch) -> None:
    """Send rows to Python in small batches to exercise the state that tasks keep across batches."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 2_000)
