"""Resample a corpus to target domain and source weights, using predicted domains.

A document belongs fractionally to each domain, by its posterior, and fully to its source. Each
document gets a sampling rate, and the expected token count of a group (a domain or source) is the
sum of rate * tokens * membership. Projected gradient descent finds rates that minimise the squared
residuals against the targets, each divided by the group's size. Each step is one aggregation over
a narrow table. Tasks pre-aggregate to one row per source, so a hot source causes no skew. Those
rows stay in a DataFrame that is joined back, so the number of sources is unbounded.

Unless a size is given, the result is the largest mixture that meets the targets. The token budget
starts at the limit set by the scarcest group. Domain and source targets may jointly allow less,
which the residuals reveal: each group's shortfall serves as a dual price on its tokens. The value
of a feasible mixture is its budget times the *demand*, the prices weighted by the target shares.
That value is bounded by the *supply*, the value of all positive-value documents at the maximum
rate. Each step therefore lowers the budget to supply / demand, which is never below the largest
feasible budget.

Gradient descent converges slowly when groups nearly coincide, for example when one source holds
most of a domain. Such fits fall back to Newton's method on the dual prices, whose iteration count
is largely insensitive to this ill-conditioning.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.corpus import (
    join_by_key,
    wrap_with_key,
    sample_labelled_documents,
    stage,
    unwrap_keyed_rows,
)
from reelmill.llm.domains import compute_domain_posteriors
from reelmill.operators import skew
from reelmill.session import SEED, create_local_dataframe

# A document's memberships sum to 2, which bounds the curvature; any step size below 1 reduces the loss.
_STEP_SIZE = 0.9
# A constant step size converges slowly when many rates are at their bounds. The short steps in
# this cycle damp the oscillation caused by the long one.
_STEP_CYCLE = (0.5, 1.0, 2.4)
_STEPS_PER_STAGE = 4
_STEPS_BEFORE_NEWTON = 40
_DAMPING = 0.4
_PRICE_GROWTH = 0.5
_SOURCES_PER_TASK = 10_000
_MIN_PROGRESS = 0.002
_ROUNDING_TOLERANCE = 1e-9

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and solver settings for the mixed corpus. Weights need not sum to 1.

    * ``source_weights``: unlisted sources get weight 0. If None, a source's weight is its token
      count raised to ``source_exponent``, which downweights large sources; rows with a null
      source then count as one additional source.
    * ``token_share``: the size of the mixed corpus relative to the input. If None, the largest
      mixture that meets the targets is used, so one scarce group can make it small. As an
      exception, scarce sources whose combined target share is at most ``tolerance`` are included
      in full instead. If no feasible size is found, the result is the closest mixture at the size
      that each group could supply individually.
    * ``max_rate``: the maximum expected number of copies of a document.
    * ``max_training_rows``: the maximum number of labelled documents used to train the classifier.
    * ``tolerance``: the fit ends when each group's residual is below this fraction of its size, or
      when it stops improving because the targets are infeasible.
    """

    domain_weights: Mapping[str, float]
    source_weights: Mapping[str, float] | None = None
    source_exponent: float = 0.5
    token_share: float | None = None
    max_rate: float = 1.0
    max_training_rows: int = 10_000
    tolerance: float = 0.002
    max_steps: int = 200


@dataclass(frozen=True)
class _GroupTargets:
    """Token counts and target shares per domain, plus a ``(source, size, share)`` table."""

    sizes: list[float]
    shares: list[float]
    sources: DataFrame
    n_sources: int


@dataclass(frozen=True)
class _Residuals:
    """Each group's expected tokens minus its target, as a fraction of the group's size."""

    by_domain: list[float]
    by_source: DataFrame
    worst: float
    loss: float
    demand: float
    last_supply: float


def compute_mixture(
    documents: DataFrame, labels: DataFrame, settings: MixtureConfig
) -> DataFrame:
    """Compute each document's sampling rate and sample its number of copies in the mixture.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` gives the ``domain`` for a
    subset of ``doc_id`` values. Returns every input row, with these columns added or replaced:
    ``n_tokens`` (word count), ``posteriors`` (a map keyed by domain), ``rate`` and ``copies``.
    ``copies`` is the rate stochastically rounded using a hash of the row's key, so task retries
    are deterministic.

    Labels for domains outside the mixture are ignored, and the weight of a domain or source with
    no tokens is redistributed to the others. A null or empty text has no tokens and gets rate 0.
    Rows with duplicate or null ids are sampled independently. Empty input gives an empty result.
    """
    domains = list(settings.domain_weights)
    weights = [
        *settings.domain_weights.values(),
        *(settings.source_weights or {}).values(),
    ]
    if not domains or min(weights) < 0:
        raise ValueError("A mixture needs at least one domain, and no negative weights")
    domain_labels = labels.select("doc_id", F.col("domain").alias("label"))
    domain_labels = domain_labels.filter(F.col("label").isin(domains))
    examples = sample_labelled_documents(
        documents, domain_labels, settings.max_training_rows
    )

    keyed_rows = wrap_with_key(documents)
    texts = keyed_rows.select("key", "row.source", "row.text")
    memberships = compute_domain_posteriors(texts, examples, domains).withColumn(
        "source", _source_key()
    )
    fitted = _fit_rates(stage(memberships), settings)

    rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
    uniform = F.shiftrightunsigned(F.xxhash64("key", F.lit(SEED)), 24) / float(1 << 40)
    return unwrap_keyed_rows(
        join_by_key(keyed_rows, fitted),
        {
            "n_tokens": F.col("n_tokens"),
            "posteriors": F.map_from_arrays(F.lit(domains), "posteriors"),
            "rate": rate,
            "copies": F.floor(rate + uniform).cast("int"),
        },
    )


def explode_copies(mixture: DataFrame) -> DataFrame:
    """Repeat each row from ``compute_mixture`` ``copies`` times, numbering the repeats in ``copy``."""
    sampled = mixture.filter("copies > 0")
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that treats null as a separate source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_source_weights(
    memberships: DataFrame, settings: MixtureConfig
) -> DataFrame:
    """Return each source's token count (``size``), token counts by domain and ``weight``."""
    by_domain = _sums_by_domain(F.col("n_tokens"), settings)
    sizes = memberships.groupBy("source").agg(
        F.sum("n_tokens").alias("size"), by_domain
    )
    if settings.source_weights is None:
        weight = F.pow("size", float(settings.source_exponent))
    else:
        weight_rows = [
            (name, float(weight)) for name, weight in settings.source_weights.items()
        ]
        weights = create_local_dataframe(
            memberships.sparkSession, weight_rows, "source string, weight double"
        )
        sizes = sizes.join(
            weights.withColumn("source", _source_key()), "source", "left"
        )
        weight = F.coalesce("weight", F.lit(0.0))
    return stage(
        sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    )


def _fit_rates(memberships: DataFrame, settings: MixtureConfig) -> DataFrame:
    """Add the fitted ``rate``. Only domain totals and a few sums over the sources are collected."""
    sources = _compute_source_weights(memberships, settings)
    totals = [F.sum(F.col("by_domain")[i]) for i in range(len(settings.domain_weights))]
    n_sources, total_weight, *sizes = sources.agg(
        F.count("*"), F.sum("weight"), *totals
    ).first()
    if not any(sizes):
        return memberships.withColumn("rate", F.lit(0.0))
    share = (F.col("weight") / (total_weight or 1)).alias("share")
    n_partitions = n_sources // _SOURCES_PER_TASK + 1
    sources = stage(sources.select("source", "size", share).coalesce(n_partitions))
    shares = _normalize_weights([*settings.domain_weights.values()], sizes)
    targets = _GroupTargets(sizes, shares, sources, n_sources)

    if settings.token_share is not None:
        return _solve_nearest_mixture(
            memberships, targets, settings.token_share * sum(sizes), settings
        )
    targets, max_budget = _compute_feasible_targets(targets, settings)
    solution = _solve_largest_mixture(memberships, targets, max_budget, settings)
    return (
        _solve_nearest_mixture(memberships, targets, max_budget, settings)
        if solution is None
        else solution
    )


def _normalize_weights(weights: list[float], sizes: list[float]) -> list[float]:
    effective_weights = [
        weight if size else 0.0 for weight, size in zip(weights, sizes, strict=True)
    ]
    total = sum(effective_weights) or 1
    return [weight / total for weight in effective_weights]


def _compute_feasible_targets(
    targets: _GroupTargets, settings: MixtureConfig
) -> tuple[_GroupTargets, float]:
    """Return adjusted targets and the largest budget at which each group can supply its own share.

    A few tiny sources must not shrink the whole mixture, so their shares are capped at the tokens
    they have available.
    """
    domain_stats = zip(targets.sizes, targets.shares, strict=True)
    limit = min(
        (size / share for size, share in domain_stats if share),
        default=sum(targets.sizes),
    )
    capacity = F.col("size") / F.col("share")
    buckets = targets.sources.filter("share > 0").groupBy(
        F.floor(F.log(1.01, capacity))
    )
    cumulative_share = 0.0
    for _, min_capacity, share in sorted(
        buckets.agg(F.min(capacity), F.sum("share")).collect()
    ):
        cumulative_share += share
        if cumulative_share > settings.tolerance:
            limit = min(limit, min_capacity)
            break
    capped_share = F.least("share", F.col("size") / limit)
    total = targets.sources.agg(F.sum(capped_share)).first()[0] or 1
    sources = targets.sources.withColumn("share", capped_share / total)
    return replace(targets, sources=sources), settings.max_rate * limit * total


def _solve_largest_mixture(
    memberships: DataFrame,
    targets: _GroupTargets,
    max_budget: float,
    settings: MixtureConfig,
) -> DataFrame | None:
    """Add the ``rate`` that meets the targets with the most tokens, or return None if not found."""
    initial_memberships = memberships
    budget = max_budget
    demand = 0.0
    memberships = memberships.withColumns(
        {"rate": F.lit(float(settings.max_rate)), "gradient": F.lit(0.0)}
    )
    for step in range(1, settings.max_steps + 1):
        if step > _STEPS_BEFORE_NEWTON:
            return _solve_dual_mixture(
                initial_memberships, targets, max_budget, budget, settings
            )
        source_stats = _expected_tokens_by_source(memberships, targets, settings)
        residuals = _compute_residuals(source_stats, targets, budget)
        if demand > _ROUNDING_TOLERANCE and residuals.last_supply < budget * demand:
            budget = residuals.last_supply / demand
            residuals = _compute_residuals(source_stats, targets, budget)
        if budget <= settings.tolerance * max_budget:
            break
        # Residuals shrink with the budget, so scale the tolerance to avoid false convergence.
        if residuals.worst <= settings.tolerance * budget / max_budget:
            logger.info(
                "The targets allow %.4g of the tokens", budget / sum(targets.sizes)
            )
            return memberships
        step_size = _STEP_CYCLE[(step - 1) % len(_STEP_CYCLE)]
        demand = residuals.demand
        memberships = _projected_gradient_step(
            memberships, targets, residuals, step, step_size, settings.max_rate
        )
    return None


def _solve_dual_mixture(
    memberships: DataFrame,
    targets: _GroupTargets,
    max_budget: float,
    upper_bound: float,
    settings: MixtureConfig,
) -> DataFrame | None:
    """Solve the dual of ``_solve_largest_mixture``, given an ``upper_bound`` on the budget.

    A document's rate increases smoothly with its value at the current dual prices. Each step moves
    the groups towards their target shares and may raise the price level, which grows the mixture
    until it reaches supply / demand.
    """
    prices, sources = [0.0] * len(targets.sizes), targets.sources.withColumn(
        "price", F.lit(0.0)
    )
    value = F.col("worth")
    posteriors = [F.col("posteriors")[i] for i in range(len(prices))]
    max_tokens = settings.max_rate * F.col("n_tokens")
    norm = F.sqrt(1 + value * value)
    rate = settings.max_rate * (1 + value / norm) / 2
    slope = max_tokens / (2 * norm**3)
    aggregates = [
        *(F.max(name).alias(name) for name in ("size", "share", "price")),
        F.sum(max_tokens * F.greatest(value, F.lit(0.0))).alias("supply"),
        _sums_by_domain(F.col("rate") * F.col("n_tokens"), settings),
        F.array(
            *(_sums_by_domain(slope * posterior, settings) for posterior in posteriors)
        ).alias("slopes"),
    ]
    tokens = sum(F.col("by_domain")[i] for i in range(len(prices)))
    totals = [F.sum(tokens), F.sum("supply"), F.sum(F.col("price") * F.col("share"))]
    n_partitions = targets.n_sources // _SOURCES_PER_TASK + 1
    for _ in range(settings.max_steps - _STEPS_BEFORE_NEWTON):
        source_prices = sources.select("source", "price")
        joined = skew.lookup_join(
            memberships, source_prices, targets.n_sources, ["source"], "key"
        )
        with_values = joined.withColumn(
            "worth", F.col("price") + _dot(posteriors, prices)
        )
        with_rates = with_values.drop("price").withColumn("rate", rate)
        combined = with_rates.unionByName(sources, allowMissingColumns=True)
        source_stats = stage(
            combined.groupBy("source").agg(*aggregates).coalesce(n_partitions)
        ).coalesce(n_partitions)

        budget, supply, demand = source_stats.agg(*totals).first()
        demand += _dot(targets.shares, prices)
        if demand > _ROUNDING_TOLERANCE:
            upper_bound = min(upper_bound, supply / demand)
        if upper_bound <= settings.tolerance * max_budget:
            break
        residuals = _compute_residuals(source_stats, targets, budget)
        gap = abs(upper_bound - budget) / max_budget
        is_largest = budget >= (1 - settings.tolerance) * upper_bound
        if is_largest and residuals.worst <= settings.tolerance * budget / max_budget:
            logger.info(
                "The targets allow %.4g of the tokens", budget / sum(targets.sizes)
            )
            return with_rates.drop("worth")
        price_level = 1 + abs(demand)
        demand_delta = (
            _PRICE_GROWTH * price_level
            if residuals.worst < gap and not is_largest
            else 0.0
        )
        damping = _DAMPING / (price_level + max(map(abs, prices)))
        price_deltas, sources = _newton_step(
            source_stats, targets, residuals, budget, demand_delta, damping, gap
        )
        prices = np.add(prices, price_deltas).tolist()
    return None


def _newton_step(
    source_stats: DataFrame,
    targets: _GroupTargets,
    residuals: _Residuals,
    budget: float,
    demand_delta: float,
    damping: float,
    gap: float,
) -> tuple[list[float], DataFrame]:
    """Return domain price deltas and updated source prices that raise demand by ``demand_delta``.

    Sources are disjoint, so each is eliminated independently (a Schur complement). That leaves one
    equation per domain and one for the demand. Damping grows with a group's residual and with the
    ``gap`` between the budget and its upper bound.
    """
    domains = range(len(targets.sizes))
    size = F.col("size")
    residual_floor = gap / 100 + _ROUNDING_TOLERANCE
    excess = sum(F.col("by_domain")[i] for i in domains) - budget * F.col("share")
    cross_terms = [sum(F.col("slopes")[i][j] for j in domains) for i in domains]
    hessian_diagonal = sum(cross_terms) + damping * (
        F.abs(excess) + residual_floor * size
    )
    source_stats = source_stats.withColumns(
        {
            "terms": F.array(*cross_terms, "share", excess),
            "give": F.coalesce(F.try_divide(F.lit(1.0), hessian_diagonal), F.lit(0.0)),
        }
    )
    n = len(domains)
    index_pairs = product(range(n + 1), range(n + 2))
    slopes, schur_correction = source_stats.agg(
        F.array(
            *(F.expr(f"sum(slopes[{i}][{j}])") for i, j in product(domains, domains))
        ),
        F.array(
            *(F.expr(f"sum(terms[{i}] * terms[{j}] * give)") for i, j in index_pairs)
        ),
    ).first()

    sizes = np.array(targets.sizes)
    domain_residuals = np.array(residuals.by_domain)
    system = np.zeros((n + 1, n + 2))
    system[:n, :n] = np.reshape(slopes, (n, n))
    system[:n, :n] += np.diag(
        damping * sizes * (np.abs(domain_residuals) + residual_floor) + (sizes == 0)
    )
    system[:n, n] = system[n, :n] = targets.shares
    system[:, -1] = *(-sizes * domain_residuals), demand_delta
    system -= np.reshape(schur_correction, system.shape)
    if not system[n, :-1].any():
        # All target shares are zero, so there is no demand to adjust.
        system[n, n] = 1
    solution = np.linalg.solve(system[:, :-1], system[:, -1]).tolist()
    adjusted_excess = _dot([F.col("terms")[i] for i in range(n + 2)], [*solution, 1.0])
    price = (F.col("price") - F.col("give") * adjusted_excess).alias("price")
    return solution[:n], source_stats.select("source", "size", "share", price)


def _dot(values: list, weights: list[float]) -> Column | float:
    return sum(value * weight for value, weight in zip(values, weights, strict=True))


def _solve_nearest_mixture(
    memberships: DataFrame,
    targets: _GroupTargets,
    budget: float,
    settings: MixtureConfig,
) -> DataFrame:
    """Add the ``rate`` that best approximates the targets for ``budget`` tokens."""
    initial_rate = float(min(budget / sum(targets.sizes), settings.max_rate))
    memberships = memberships.withColumns(
        {"rate": F.lit(initial_rate), "gradient": F.lit(0.0)}
    )
    max_residual = previous_loss = float("inf")
    for step in range(1, settings.max_steps + 1):
        residuals = _compute_residuals(
            _expected_tokens_by_source(memberships, targets, settings), targets, budget
        )
        max_residual = residuals.worst
        if max_residual <= settings.tolerance:
            return memberships
        if residuals.loss > (1 - _MIN_PROGRESS) * previous_loss:
            break
        memberships = _projected_gradient_step(
            memberships, targets, residuals, step, _STEP_SIZE, settings.max_rate
        )
        previous_loss = residuals.loss
    logger.warning(
        "The mixture's targets were not met; a group is off by %.3g of its size",
        max_residual,
    )
    return memberships


def _sums_by_domain(tokens: Column, settings: MixtureConfig) -> Column:
    sums = (
        F.sum(tokens * F.col("posteriors")[i])
        for i in range(len(settings.domain_weights))
    )
    return F.array(*sums).alias("by_domain")


def _expected_tokens_by_source(
    memberships: DataFrame, targets: _GroupTargets, settings: MixtureConfig
) -> DataFrame:
    """Return each source's ``size``, ``share``, ``supply`` and expected tokens ``by_domain``."""
    value = F.col("n_tokens") * F.greatest(-F.col("gradient"), F.lit(0.0))
    combined = memberships.unionByName(targets.sources, allowMissingColumns=True)
    source_stats = combined.groupBy("source").agg(
        F.max("size").alias("size"),
        F.max("share").alias("share"),
        (settings.max_rate * F.sum(value)).alias("supply"),
        _sums_by_domain(F.col("rate") * F.col("n_tokens"), settings),
    )
    n_partitions = targets.n_sources // _SOURCES_PER_TASK + 1
    return stage(source_stats.coalesce(n_partitions)).coalesce(n_partitions)


def _compute_residuals(
    source_stats: DataFrame, targets: _GroupTargets, budget: float
) -> _Residuals:
    domain_tokens = [F.col("by_domain")[i] for i in range(len(targets.sizes))]
    residual = F.coalesce(
        F.try_divide(sum(domain_tokens) - budget * F.col("share"), "size"), F.lit(0.0)
    )
    max_residual, loss, surplus, supply, *expected_tokens = source_stats.agg(
        F.max(F.abs(residual)),
        F.sum(residual * residual * F.col("size")),
        F.sum(residual * F.col("share")),
        F.sum("supply"),
        *map(F.sum, domain_tokens),
    ).first()
    domain_stats = zip(expected_tokens, targets.shares, targets.sizes, strict=True)
    by_domain = [
        (tokens - budget * share) / size if size else 0.0
        for tokens, share, size in domain_stats
    ]
    return _Residuals(
        by_domain,
        source_stats.select("source", residual.alias("miss")),
        worst=max(max_residual, *map(abs, by_domain)),
        loss=loss
        + sum(r * r * size for r, size in zip(by_domain, targets.sizes, strict=True)),
        demand=-surplus
        - sum(r * share for r, share in zip(by_domain, targets.shares, strict=True)),
        last_supply=supply,
    )


def _projected_gradient_step(
    memberships: DataFrame,
    targets: _GroupTargets,
    residuals: _Residuals,
    step: int,
    step_size: float,
    max_rate: float,
) -> DataFrame:
    """Take one gradient step, scaled by document length, and clip rates to ``[0, max_rate]``."""
    joined = skew.lookup_join(
        memberships, residuals.by_source, targets.n_sources, ["source"], "key"
    )
    domain_terms = (
        F.col("posteriors")[i] * residual
        for i, residual in enumerate(residuals.by_domain)
    )
    with_gradients = joined.withColumn(
        "gradient", sum(domain_terms, F.col("miss"))
    ).drop("miss")
    rate = F.greatest(F.col("rate") - step_size * F.col("gradient"), F.lit(0.0))
    updated = with_gradients.withColumn("rate", F.least(rate, F.lit(max_rate)))
    # A salted join reads its input twice, so without staging the plan would double at every step.
    is_salted = targets.n_sources > skew.MAX_BROADCAST_ROWS
    return stage(updated) if is_salted or step % _STEPS_PER_STAGE == 0 else updated
