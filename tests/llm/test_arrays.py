"""Test the rolling hash used for shingles, n-grams and anchors."""

from __future__ import annotations

import numpy as np
import pytest

from keelwatch.llm.arrays import mix64, rolling_hashes
from tests.llm.corpus import ngrams


@pytest.mark.parametrize("width", [*range(1, 14), 25])
def test_hashes_are_equal_iff_windows_are_equal(width):
    values = (np.random.default_rng(width).random(600) < 0.1).astype(np.uint64)
    windows = ngrams(values.tolist(), width)
    hashes = rolling_hashes(mix64(values), width)[: len(windows)].tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))
