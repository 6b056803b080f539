"""The ranges that quality rules judge by, against exact quantiles."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import quality


def exact_limits(groups: dict[tuple[str, str], np.ndarray], width: float, even: int) -> dict[tuple[str, str], tuple]:
    """Highest accepted symbol share per group, from the values themselves."""
    def usual(values):
        low, mid, high = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
        return np.array([mid, width * max(min(high - mid, mid - low), quality.LEAST_SPREAD["symbol_share"])])

    def leaning(own, other):
        weight = len(own) / (len(own) + even)
        return weight * usual(own) + (1 - weight) * other

    corpus = usual(np.concatenate(list(groups.values())))
    limits = {}
    for (lang, source), own in groups.items():
        language = leaning(np.concatenate([v for k, v in groups.items() if k[0] == lang]), corpus)
        mid, reach = leaning(own, language)
        limits[lang, source] = min(mid + reach, language[0] + 2 * language[1])
    return limits


def found_limits(spark, groups):
    rows = [(*k, float(v), 5.0, 0.0) for k, values in groups.items() for v in values]
    measured = spark.createDataFrame(rows, "lang string, source string, symbol_share double, word_length double, dup_line_share double")
    return {(r.lang, r.source): r.max_symbol_share for r in quality.thresholds(measured, 6.0, 50, 4000).collect()}


def test_ranges_follow_the_exact_quantiles(spark):
    rng = np.random.default_rng(5)
    groups = {(lang, source): rng.gamma(2, 0.01 * (1 + i), size)
              for i, (lang, source, size) in enumerate([("en", "a", 301), ("en", "b", 12), ("de", "a", 90), ("de", "c", 1)])}
    expected, got = exact_limits(groups, 6.0, 50), found_limits(spark, groups)
    assert got == {k: pytest.approx(v, rel=0.02) for k, v in expected.items()}


def test_one_more_document_hardly_moves_a_range(spark):
    values = np.random.default_rng(6).gamma(2, 0.01, 1000)
    limits = [found_limits(spark, {("en", "big"): values * 3, ("en", "own"): values[:n]})["en", "own"]
              for n in (49, 50, 51, 199, 200, 201)]
    for a, b in [*zip(limits[:3], limits[1:3]), *zip(limits[3:], limits[4:])]:
        assert b == pytest.approx(a, rel=0.05)
