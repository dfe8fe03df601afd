"""Mix sources to target weights using entropy balancing, implemented entirely in Spark SQL.

A document's sampling *rate* is its expected number of copies. Rates are kept as close to 1 as
possible, in relative entropy, while each source meets its target word count::

    minimise    sum of  mass * (rate * log(rate) - rate)
    subject to  sum of  size * rate = target  in each source,  and  rate <= max_copies

A document's mass is its size plus the mean size in its source, which limits the shift in both the
word and document distributions. The solution is ``rate = exp(tilt * size / mass)`` up to the cap,
where ``tilt`` is the dual variable of the source's constraint. Newton's method solves for all tilts
at once, with one aggregation per iteration. Sources are never collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.corpus import deduplicate_by_id, split_on_whitespace
from wayfold.scale.ordering import with_running_total
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import broadcast_if_small, broadcast_or_salted_join

_TOLERANCE = 1e-6
# Documents larger than this share of their source are rounded by an independent random draw.
_LARGE_SHARE = 0.05


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, rate, copies, taken`` per document.

    Sizes are word counts, split on ASCII whitespace. A budget of ``scale`` times the total word
    count is allocated to sources by their ``weight`` in ``weights``. Each target is capped at
    ``max_copies`` times the source size and the excess is redistributed. ``taken`` is ``copies``
    times ``size``; per source it sums to the target within half a document. The result is
    deterministic for a given input and ``seed``.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and a source with several weights uses the largest. Null and blank texts have size 0 and no
    copies. Ties are broken by id. Rows are deduplicated by id, keeping the greatest text; rows with
    a null id have size 0. Other columns are ignored. Empty input returns an empty result.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "The scale cannot be negative, and one copy at least must be allowed"
        )
    # Structs with null fields compare equal in a join, so this join key is null-safe.
    key = F.struct("source").alias("key")
    size = (
        F.when(F.isnotnull("doc_id"), F.size(split_on_whitespace("text")))
        .otherwise(0)
        .cast("bigint")
    )
    doc_sizes = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = materialize(
        doc_sizes.select("doc_id", key, size.alias("size")), "sizes"
    )

    size_counts = materialize(doc_sizes.groupBy("key", "size").count(), "size-counts")
    weights = weights.groupBy(key).agg(F.max("weight").alias("weight"))
    sources = _solve_tilts(
        size_counts,
        _compute_targets(size_counts, weights, scale, max_copies),
        max_copies,
    )
    rate = F.round(_sampling_rate(max_copies), 9).alias("rate")
    joined = broadcast_or_salted_join(doc_sizes, sources, "key")
    rounded = _round_rates(
        joined.select(*doc_sizes.columns, "source_size", "target", rate), seed
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return rounded.select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        sampled_words,
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus with one row per document copy, numbered from 1 in ``copy_no``."""
    copies = mix.filter("copies > 0").select("doc_id", F.col("copies").alias("copy_no"))
    copies = broadcast_if_small(materialize(copies, "copies"))
    sampled_docs = deduplicate_by_id(docs.drop("copy_no")).join(copies, "doc_id")
    return sampled_docs.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copy_no"))
    )


def _compute_targets(
    size_counts: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute target word counts by water-filling, redistributing the excess of capped sources."""
    sources = size_counts.groupBy("key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.sum("count").alias("n_docs"),
    )
    sources = materialize(sources.join(weights, "key", "left"), "sources")
    weight = F.greatest("weight", F.lit(0.0))
    limit = max_copies * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * weight >= limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (scale * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    mean_size = (F.col("source_size") / F.col("n_docs")).alias("mean_size")
    target = F.least(level * weight, limit).alias("target")
    return sources.select("key", "source_size", mean_size, target)


def _leverage() -> Column:
    return F.try_divide("size", F.col("size") + F.col("mean_size"))


def _sampling_rate(max_copies: int) -> Column:
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(F.col("target") >= max_copies * F.col("source_size"), max_copies)
        .otherwise(F.least(F.exp(F.col("tilt") * _leverage()), F.lit(max_copies)))
    )


def _solve_tilts(
    size_counts: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``tilt``. Newton steps are bracketed as the cap makes the dual non-smooth."""
    tilt, low, high, excess = map(F.col, ("tilt", "low", "high", "excess"))
    # Leverage lies between that of a one-word document and 1, which brackets the solution.
    initial_tilt = F.zeroifnull(F.log(F.try_divide("target", "source_size")))
    tilt_bound = initial_tilt * (1 + F.col("mean_size"))
    state = sources.withColumns(
        {
            "low": F.least(initial_tilt, tilt_bound),
            "high": F.greatest(initial_tilt, tilt_bound),
            "tilt": initial_tilt,
        }
    )
    expected_words = F.col("count") * F.col("size") * _sampling_rate(max_copies)
    curvature = F.when(
        _sampling_rate(max_copies) < max_copies, expected_words * _leverage()
    )
    converged = F.abs(excess) <= _TOLERANCE * F.col("target")
    while True:
        residuals = size_counts.join(state, "key").groupBy(state.columns)
        residuals = residuals.agg(
            (F.sum(expected_words) - F.col("target")).alias("excess"),
            F.sum(curvature).alias("curvature"),
        )
        residuals = materialize(residuals, "tilts")
        if residuals.filter(~converged).isEmpty():
            return residuals.select(*sources.columns, "tilt")
        newton_tilt = tilt - F.try_divide(excess, "curvature")
        next_tilt = F.when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        ).otherwise((low + high) / 2)
        state = (
            residuals.withColumn("low", F.when(excess < 0, tilt).otherwise(low))
            .withColumn("high", F.when(excess > 0, tilt).otherwise(high))
            .withColumn("tilt", F.when(converged, tilt).otherwise(next_tilt))
            .select(state.columns)
        )


def _round_rates(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` by rounding each rate down or up so that each source stays on target.

    Documents are ranked by the odds ratio of a uniform draw to their fractional rate (Pareto
    sampling) and rounded up while their source has budget left. Large documents are ranked first or
    last, so the cutoff falls among small ones. The best fit past the cutoff fills the remaining gap.
    """
    size, base_copies = F.col("size"), F.floor("rate")
    fraction = F.col("rate") - base_copies
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    tier = F.when(
        size > _LARGE_SHARE * F.col("source_size"), F.signum(draw - fraction)
    ).otherwise(0)
    odds = draw * (1 - fraction) / ((1 - draw) * fraction)

    budgets = doc_rates.groupBy("key").agg(
        (F.max("target") - F.sum(base_copies * size)).alias("room")
    )
    candidates = doc_rates.filter(fraction > 0).select(
        "key", "doc_id", "size", tier.alias("tier"), odds.alias("odds")
    )
    candidates = with_running_total(
        candidates, ["tier", "odds", "doc_id"], size, "filled", ["key"]
    )
    candidates = materialize(
        broadcast_or_salted_join(candidates, budgets, "key"), "queue"
    )

    within_budget = F.col("filled") <= F.col("room")
    gaps = candidates.groupBy("key").agg(
        (F.max("room") - F.sum(F.when(within_budget, size).otherwise(0))).alias("gap")
    )
    best_fits = (
        broadcast_or_salted_join(candidates, gaps, "key")
        .filter(~within_budget & (size < 2 * F.col("gap")))
        .groupBy("key")
        .agg(
            F.min_by("doc_id", F.struct(F.abs(size - F.col("gap")), "filled")).alias(
                "doc_id"
            )
        )
    )
    round_up_ids = (
        candidates.filter(within_budget)
        .select("doc_id")
        .union(best_fits.select("doc_id"))
    )
    joined = doc_rates.join(
        round_up_ids.withColumn("extra", F.lit(1)), "doc_id", "left"
    )
    return joined.withColumn("copies", base_copies + F.zeroifnull("extra"))
