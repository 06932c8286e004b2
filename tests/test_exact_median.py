"""The exact median against a sort, with values that are hard to part."""

from __future__ import annotations

import random
from statistics import median

import pytest

from hitlens.operators import properties


@pytest.mark.parametrize("few", [1, 10_000])
def test_median_of_uneven_values(spark, monkeypatch, few):
    """Also when the range is narrowed down to a single value."""
    monkeypatch.setattr(properties, "FEW_VALUES", few)
    rng = random.Random(1)
    for values in ([], [None], [5.0], [1.0, 2.0], [7.0] * 50, [-1e17, 0.0001, 0.0002, 0.0003, 1e17], [rng.paretovariate(0.3) for _ in range(301)]):
        rows = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
        known = [v for v in values if v is not None]
        assert properties.exact_median(rows) == (median(known) if known else None)
