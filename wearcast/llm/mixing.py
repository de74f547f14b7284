"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

The budget is allocated to sources by weight, with a cap on repetition. Each source's target is filled first with full
copies of all its documents. The remainder is a fixed-size sample: each document has an inclusion probability, is ranked
by its random odds divided by its inclusion odds, and is selected in rank order until the remainder is filled. Size is
measured in the same unit as the budget, so a source misses its target by at most half a document.

To avoid sorting an entire source, ranks are binned. A document's position is the cumulative size of the preceding bins
plus its position within its own bin. Using sqrt(n) bins for a source of n documents keeps both steps small.

Only ids and sizes are ranked. This gives each source a *cutoff*, the first position excluded from its sample. The full
rows are then filtered against the cutoff without shuffling the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.documents import row_key, word_count
from wearcast.llm.frames import skew_safe_join, materialise
from wearcast.operators.slices import add_row_number, running_totals

_ORDER_IN_BIN = ["rank", "doc_id", "size"]


def prefer_longer(size: Column) -> Column:
    """Return a preference score that is 0 for an empty text, 0.5 at size 100 and approaches 1 as size grows."""
    return size / (size + 100)


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for a data mix.

    Attributes:
        budget: size of the mix, as a multiple of the total size of all documents.
        max_copies: maximum number of copies of a document. Budget that a source cannot fill is redistributed by weight.
        size: document size expression, word count by default. ``lit(1)`` samples a fixed number of documents.
        preference: maps size to a score from 0 to 1 that biases the inclusion probabilities within a source.
    """

    budget: float = 1.0
    max_copies: int = 3
    size: Column = field(default_factory=word_count)
    preference: Callable[[Column], Column] = prefer_longer
    seed: int = 42


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = materialise(
        docs.select("source", F.col("source").isNull().alias("is_null")).distinct()
    )
    numbered = add_row_number(sources, [], ["is_null", "source"], "turn")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in weights])[
            F.col("turn") % len(weights)
        ].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings | None = None
) -> DataFrame:
    """Compute the number of copies of each row of ``docs``, given ``weights``, a table of ``source`` and ``weight``.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (size times copies),
    ``source``, ``n_copies`` and ``inclusion``, the probability of one extra copy beyond the source's full copies.

    The result is deterministic for the same rows and seed. Null is treated as a regular source. Sources with no
    positive weight or with zero size get no copies, and multiple weights for a source are summed. Each row is counted
    separately, even if its id is null or duplicated.
    """
    settings = settings or MixSettings()
    doc_stats = materialise(_measure_documents(docs, settings).drop("row"))
    plan = _draw_sample(
        doc_stats, _compute_quotas(doc_stats, weights, settings)
    ).withColumn("taken", F.col("size") * F.col("n_copies"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "group.source",
        "n_copies",
        "inclusion",
    )


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings | None = None
) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, each repeated as many times as ``plan_mix`` specifies.

    Rows with the same id, text and source tie. If the cutoff falls within a tie, only the planned number are sampled.
    """
    settings = settings or MixSettings()
    docs_with_stats = _measure_documents(docs, settings)
    doc_stats = materialise(docs_with_stats.drop("row"))
    quotas = _compute_quotas(doc_stats, weights, settings)
    cutoffs = materialise(
        quotas.join(
            _find_sample_cutoffs(_draw_sample(doc_stats, quotas)), "group", "left"
        )
    )

    ranked = _with_sampling_rank(docs_with_stats, cutoffs).withColumn(
        "place", F.struct("bin", *_ORDER_IN_BIN)
    )
    n_copies = F.expr("int(whole) + int(cut IS NULL OR place < cut.place)")
    mixed = ranked.select("row", F.explode(F.array_repeat(F.lit(0), n_copies))).select(
        "row.*"
    )
    if cutoffs.where("cut.n_sampled > 0").isEmpty():
        return mixed
    tied = ranked.where("cut.n_sampled > 0 AND place = cut.place")
    tied = materialise(
        tied.selectExpr(
            "row",
            "xxhash64(group) AS tie",
            "monotonically_increasing_id() AS serial",
            "cut",
        )
    )
    return mixed.union(
        add_row_number(tied, ["tie"], ["serial"], "turn")
        .where("turn < cut.n_sampled")
        .select("row.*")
    )


def _measure_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = F.greatest(settings.size.cast("long"), F.lit(0))
    # Cast to decimal so that sums do not depend on row order.
    preference = F.least(
        F.greatest(settings.preference(size), F.lit(0)), F.lit(1)
    ).cast("decimal(7, 6)")
    return docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        # Wrap the source in a struct to make joins on it null-safe.
        F.struct("source").alias("group"),
        size.alias("size"),
        preference.alias("preference"),
        (
            (
                F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), row_key()), 12)
                + 0.5
            )
            / 2**52
        ).alias("random"),
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target, full copies (``whole``), remainder to sample (``rest``) and ranking inputs."""
    valid_weights = weights.where(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_stats = doc_stats.groupBy("group").agg(
        F.expr("sum(size) AS source_size"),
        F.expr(
            "double(sum(size * preference)) / greatest(sum(size), 1) AS mean_preference"
        ),
        F.expr("ceil(sqrt(count(*))) AS n_bins"),
    )
    capacity = (F.col("source_size") * settings.max_copies).cast("double")
    sources = materialise(
        source_stats.join(source_weights, "group", "left")
        .fillna({"weight": 0.0})
        .withColumn("supply", capacity)
    )
    return materialise(
        sources.withColumn(
            "target",
            F.least(
                "supply",
                F.col("weight") * _compute_size_per_weight(sources, settings.budget),
            ),
        )
        .withColumn("whole", F.expr("floor(target / greatest(source_size, 1))"))
        .withColumn("rest", F.expr("greatest(target - whole * source_size, 0)"))
    )


def _compute_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the size allocated per unit of weight after redistributing the budget that capped sources cannot fill.

    Sources are exhausted in order of capacity per weight. Assuming that all sources before a given one are exhausted
    gives a lower bound, which is exact for the first source with enough capacity, so the result is the largest bound.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    weighted = sources.where("weight > 0").selectExpr(
        "*", "supply / weight AS dry_at", "xxhash64(group) AS tie"
    )
    aggregates = {
        "supplied": (F.sum, F.col("supply")),
        "served": (F.sum, F.col("weight")),
    }
    cumulative = running_totals(
        weighted, [], ["dry_at", "tie"], aggregates, include_current=False
    ).fillna(0.0, list(aggregates))
    remaining_weight = F.greatest(total_weight - F.col("served"), "weight")
    return cumulative.agg(
        F.max((budget * total_size - F.col("supplied")) / remaining_weight)
    ).first()[0]


def _with_sampling_rank(df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Join each row to its source's quota and add ``inclusion``, ``rank`` and ``bin``."""
    fraction = F.expr("rest / greatest(source_size, 1)")
    random = F.col("random")
    inclusion = F.col("inclusion")
    # The adjusted probability stays in [0, 1] and keeps the expected sample size equal to `rest`.
    adjusted_probability = fraction + fraction * (1 - fraction) * (
        F.col("preference").cast("double") - F.col("mean_preference")
    )
    # Map the odds ratio q = (u / (1 - u)) / (p / (1 - p)) to q / (1 + q), which preserves order and lies in [0, 1].
    rank = (
        random * (1 - inclusion) / (random * (1 - inclusion) + (1 - random) * inclusion)
    )
    return (
        skew_safe_join(df, quotas, ["group"], "random")
        .withColumn("inclusion", adjusted_probability)
        .withColumn("rank", F.when(inclusion > 0, rank).otherwise(random))
        # Normalising by the source's sampling odds preserves order and fills the bins evenly.
        .withColumn(
            "spread",
            F.expr(
                "rank * rest / nullif(rank * rest + (1 - rank) * (source_size - rest), 0)"
            ),
        )
        .withColumn(
            "bin", F.expr("floor(n_bins * if(rest > 0, coalesce(spread, rank), rank))")
        )
    )


def _draw_sample(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Rank the rows with ``_with_sampling_rank`` and add ``is_sampled`` and ``n_copies``."""
    bin_sizes = (
        _with_sampling_rank(doc_stats, quotas)
        .groupBy("group", "bin")
        .agg(F.sum("size").alias("size"))
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("group").orderBy("bin")
    ) - F.col("size")
    offsets = bin_sizes.select("group", "bin", preceding_size.alias("offset"))

    bin_window = Window.partitionBy("group", "bin").orderBy(*_ORDER_IN_BIN)
    midpoint = (
        F.col("offset")
        + F.sum("size").over(bin_window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size") / 2
    )
    ranked = _with_sampling_rank(doc_stats, quotas).join(
        offsets.hint("merge"), ["group", "bin"]
    )
    flagged = ranked.withColumn("is_sampled", midpoint < F.col("rest"))
    return flagged.withColumn(
        "n_copies", F.col("whole") + F.col("is_sampled").cast("long")
    )


def _find_sample_cutoffs(plan: DataFrame) -> DataFrame:
    """Return the cutoff (``cut``) of each source that has unsampled rows.

    It holds the first position with an unsampled row (``place``) and the number of rows sampled there (``n_sampled``).
    """
    position_counts = plan.groupBy("group", "bin", *_ORDER_IN_BIN).agg(
        F.count_if("is_sampled").alias("n_sampled"), F.count("*").alias("n_rows")
    )
    cutoff = F.struct(F.struct("bin", *_ORDER_IN_BIN).alias("place"), "n_sampled")
    return (
        position_counts.where("n_sampled < n_rows")
        .groupBy("group")
        .agg(F.min(cutoff).alias("cut"))
    )
