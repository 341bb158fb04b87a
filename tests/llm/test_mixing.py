"""Test Poisson resampling against the theoretical distribution and the target source weights."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from starforge.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from starforge.llm.queries import source_mix
from starforge.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_table_rows


@pytest.fixture
def docs(spark):
    sources = ["big"] * 9000 + [None] * 1000 + ["tiny"]
    rows = [(doc_id, "0123456789", source) for doc_id, source in enumerate(sources)] + [
        (-1, None, "void")
    ]
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    means = (1e-9, 0.3, 1.0, 7.5, 250.0, 300.0, 5000.0)
    probabilities = (1e-9, 0.1, 0.5, 0.74, 0.999999)
    cases = [(mean, probability) for mean in means for probability in probabilities]
    input_df = create_local_dataframe(
        spark, [*cases, (0.0, 0.9)], "mean double, p double"
    )
    expected = [(*case, compute_quantile(*case)) for case in cases] + [(0.0, 0.9, 0)]
    assert_same_rows(
        input_df.select("*", poisson_quantile(F.col("mean"), F.col("p"))), expected
    )


def test_output_matches_target_weights_and_is_globally_shuffled(docs):
    mixed_rows = mix_sources(
        docs, {"big": 2, None: 1, "tiny": 1, "void": 5, "absent": 5}, epochs=2
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"big": 10_000, None: 5000, "tiny": 5000}, rel=0.05
    )
    copy_numbers = sorted(row.copy for row in mixed_rows if row.source == "tiny")
    assert copy_numbers == list(range(1, len(copy_numbers) + 1))
    n_sampled_docs = len({row.doc_id for row in mixed_rows if row.source == "big"})
    assert 1 - n_sampled_docs / 9000 == pytest.approx(math.exp(-10 / 9), abs=0.02)
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        {row.shuffle_key for row in mixed_rows}
    )
    assert sum(row.source == "tiny" for row in mixed_rows[:1000]) == pytest.approx(
        250, abs=50
    )


def test_temperature_sampling_rebalances_sources(docs):
    rates_df = compute_source_rates(docs.filter("source IS DISTINCT FROM 'tiny'"))
    assert_same_rows(
        rates_df,
        [
            ("big", 90_000, 0.75, 0.75 / 0.9),
            (None, 10_000, 0.25, 2.5),
            ("void", 0, 0.0, 0.0),
        ],
    )
    with pytest.raises(ValueError):
        compute_source_rates(docs, {"big": -1})


def test_sampling_depends_only_on_seed_and_row(docs):
    baseline_rows = mix_sources(docs).collect()
    assert (
        mix_sources(docs.repartition(5)).collect()
        == baseline_rows
        != mix_sources(docs, seed=1).collect()
    )
    assert_same_rows(mix_sources(docs.union(docs)), baseline_rows * 2)


def test_preserves_sample_document_content_and_approximate_row_count(spark, data_dir):
    rows = read_table_rows(
        data_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    mixed_rows = source_mix(spark, data_dir).collect()
    assert {row[:5] for row in mixed_rows} <= set(rows) and len(
        mixed_rows
    ) == pytest.approx(len(rows), rel=0.15)
