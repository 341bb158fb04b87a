"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its current size. Each document's number of copies
is drawn from a Poisson distribution with that mean. Sampling evaluates the inverse CDF at a hash of the
document, so it needs no coordination and is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import text_or_empty, with_lookup_columns
from starforge.session import get_shuffle_partitions
from starforge.storage import materialize

_COPIES_PER_ROW = 1024
_MAX_STDDEVS = 10


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Only counts within ten standard deviations are summed, since the tail mass is below double precision.
    Terms are computed in log space to avoid underflow for large means.
    """
    low = F.floor(mean - _MAX_STDDEVS * F.sqrt(mean))
    min_count = F.when(low >= 100, low).otherwise(0)
    max_count = F.ceil(mean + _MAX_STDDEVS * F.sqrt(mean)) + 20
    # Approximate the first term's factorial with Stirling's series.
    stirling = (
        low * F.log(mean / low) + low - F.log(2 * math.pi * low) / 2 - 1 / (12 * low)
    )
    log_term = F.when(low >= 100, stirling).otherwise(0.0) - mean

    def make_state(log_term: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), cdf.alias("total"), count.alias("count")
        )

    def accumulate(acc: Column, count: Column) -> Column:
        cdf = acc["total"] + F.exp(acc["log_term"])
        next_state = make_state(
            acc["log_term"] + F.log(mean / (count + 1)), cdf, count + 1
        )
        return F.when(cdf <= probability, next_state).otherwise(acc)

    final_state = F.aggregate(
        F.sequence(min_count, max_count),
        make_state(log_term, F.lit(0.0), min_count),
        accumulate,
    )
    return F.when(mean > 0, final_state["count"]).otherwise(0)


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the size (``n_chars``), target share (``weight``) and sampling ``rate`` of each ``source``.

    The target size of the mix is ``epochs`` times the character count of ``docs``. ``weights`` gives each
    source's relative share; unlisted sources get zero. Without ``weights``, shares are proportional to
    size raised to ``1 / temperature``, which flattens the distribution. Sources with no text get zero
    weight, and the remaining weights are renormalized.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights finite and not negative"
        )
    source, size = F.col("source"), F.col("n_chars")
    raw_weight = F.pow(size, 1 / temperature)
    if weights is not None:
        raw_weight = F.coalesce(
            *[
                F.when(source.eqNullSafe(name), share)
                for name, share in weights.items()
            ],
            F.lit(0.0),
        )
    sizes = docs.groupBy("source").agg(
        F.sum(F.length(text_or_empty())).alias("n_chars")
    )
    sizes = materialize(
        sizes.withColumn("weight", F.when(size > 0, raw_weight).otherwise(0.0))
    )
    total_chars, total_weight = sizes.agg(F.sum(size), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_chars or 0)) / F.greatest(size, F.lit(1))
    return sizes.withColumns({"weight": share, "rate": rate})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` at the rates from :func:`compute_source_rates`, in random order across all sources.

    Each sampled copy is one row, numbered from 1 in ``copy``; documents with zero copies are dropped. Rows are
    sorted by the hash ``shuffle_key``. ``seed`` controls both the sampling and the order.

    A null source is treated as its own source. Null and empty texts add nothing to their source's size but are sampled
    at its rate. Rows with equal ``doc_id`` and text (null-safe) get the same count. Empty input gives empty output.
    """
    rates = compute_source_rates(docs, weights, temperature, epochs)
    hash_col, count_col, start_col, copy_col = (
        f"{name}_{uuid4().hex}" for name in ("draw", "count", "first", "copy")
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = F.shiftrightunsigned(doc_hash, 11) / float(1 << 53)
    with_counts = with_lookup_columns(
        docs,
        F.array("source"),
        rates.select(F.array("source").alias("source"), "rate"),
        lambda source: {
            hash_col: doc_hash,
            count_col: poisson_quantile(source["rate"], uniform),
        },
    )
    batch_starts = F.when(
        F.col(count_col) > 0, F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_ROW))
    )
    batches = with_counts.withColumn(start_col, F.explode(batch_starts))
    # Repartition so that upsampling a small, heavily weighted source is spread across many tasks.
    if not rates.filter(F.col("rate") > _COPIES_PER_ROW).isEmpty():
        batches = batches.repartition(
            get_shuffle_partitions(docs.sparkSession), hash_col, start_col
        )
    copies = batches.withColumn(
        copy_col,
        F.explode(
            F.sequence(
                start_col, F.least(count_col, F.col(start_col) + _COPIES_PER_ROW - 1)
            )
        ),
    )
    keyed = copies.withColumns(
        {"copy": F.col(copy_col), "shuffle_key": F.xxhash64(hash_col, copy_col)}
    )
    return keyed.drop(hash_col, count_col, start_col, copy_col).orderBy("shuffle_key")
