"""Test Poisson resampling against the theoretical distribution and the target source weights."""

import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import expr

from taktline.llm.mixing import mix_sources, poisson_table, compute_sampling_rates
from tests.compare import assert_same_rows
from tests.llm.corpus import Doc, documents


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


@pytest.fixture(scope="module")
def skewed(session):
    return documents(
        session,
        [
            Doc(n, "x" * 9, source=("web", "web", "web", "books")[n % 4])
            for n in range(4000)
        ],
    )


@pytest.mark.parametrize("rate", [1e-6, 0.7, 30, 2e6])
def test_poisson_table_mean_and_variance_equal_rate(rate):
    min_count, cdf = poisson_table(rate)
    pmf = np.diff(cdf, prepend=0)
    counts = min_count + np.arange(len(cdf))
    assert (pmf @ counts, pmf @ (counts - rate) ** 2) == pytest.approx((rate, rate))


def test_sampling_rates_match_explicit_or_smoothed_weights(skewed):
    rates = compute_sampling_rates(
        skewed, {"web": 1, "books": 3, "absent": 50}, epochs=2
    )
    assert_same_rows(
        rates, [("web", 30_000, 0.25, 2 / 3), ("books", 10_000, 0.75, 6.0)]
    )
    assert_same_rows(
        compute_sampling_rates(skewed, smoothing=0).select("rate"), [(2 / 3,), (2.0,)]
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(skewed, {"web": -1})


def test_output_matches_target_proportions_and_shuffle_is_deterministic(skewed):
    mixed = mix_sources(skewed, {"web": 1, "books": 1}).collect()
    for sample in (mixed, mixed[:1000]):
        assert Counter(row.source for row in sample)["books"] / len(
            sample
        ) == pytest.approx(0.5, abs=0.05)
    assert len(mixed) == pytest.approx(4000, rel=0.05)
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert mix_sources(skewed.repartition(5), {"web": 1, "books": 1}).collect() == mixed


def test_edge_case_copy_counts_match_hash_based_poisson_draws(odd_docs):
    rates = {
        row.source: row.rate
        for row in compute_sampling_rates(odd_docs, smoothing=0, epochs=3).collect()
    }
    assert None in rates and max(rates.values()) > 256
    draws = odd_docs.select(
        "doc_id",
        "source",
        expr("shiftrightunsigned(xxhash64(7L, doc_id, nvl(text, '')), 11)"),
    )
    expected = [
        (doc_id, source, copy_index, "mine")
        for doc_id, source, draw in draws.collect()
        for copy_index in range(poisson_quantile(rates[source], draw / 2**53))
    ]
    mixed = mix_sources(odd_docs, seed=7, smoothing=0, epochs=3)
    assert_same_rows(mixed.select("doc_id", "source", "copy", "draw"), expected)


def test_samples_only_sources_listed_in_weights(odd_docs):
    assert mix_sources(odd_docs, {None: 1}, epochs=0.01).select(
        "source"
    ).distinct().collect() == [(None,)]
    assert mix_sources(odd_docs, {"absent": 1}).collect() == []


def test_empty_table(no_docs):
    assert mix_sources(no_docs).collect() == []
