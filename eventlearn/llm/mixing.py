"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

Based on Rosén, "On sampling with probability proportional to size" (1997). Each document first gets one copy for every
full copy of its source that fits in the target. For the remainder, documents get unequal inclusion probabilities and
are ranked by random odds divided by inclusion odds. The sample is a prefix of that ranking with a predetermined size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.functions.sizes import estimate_broadcast_size
from eventlearn.llm.columns import as_column, unique_column_name
from eventlearn.operators.ordered import with_global_row_number
from eventlearn.operators.skew import MAX_HOT_KEYS, HotKeys
from eventlearn.settings import BROADCAST_ROWS, ROWS_PER_TASK
from eventlearn.sources.folders import Scratch

_REPEATS_PER_TASK = 10_000

# Joins a DataFrame to a lookup table with at most one row per source. The join key is the lookup table's first column.
_SourceJoin = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    A budget of ``share`` times the corpus size is allocated by weight. Each source is capped at ``max_copies`` times
    its own size, and any excess is redistributed to the others. If ``weights`` is a mapping, unlisted sources are
    excluded. If it is a sequence, weights are assigned cyclically to the sources in sorted order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 1
    seed: int = 1

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                f"Needs weights and a share that are not negative, and at least one copy: {self}"
            )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | str,
    *,
    preference: Column | str | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    Each source's sampled size is within half a document's size of its target. Use a size of 1 to target a document
    count, or a word count to target a number of words. The last copy's inclusion probability is proportional to
    ``preference``, capped at 1. The default is log size, which downweights fragments with little length bias otherwise.

    Null or negative sizes and preferences are treated as 0, and rows with zero preference are not sampled for the
    remainder. Null sources are grouped as one source. Sampling is determined by the seed and id; rows with duplicate
    or null ids are still sampled independently.
    """
    scratch = Scratch(docs.sparkSession)
    index_col, key_col, doc_col, params_col = (
        unique_column_name(docs, prefix)
        for prefix in ("turn", "source", "own", "terms")
    )
    sized = _with_occurrence_index(scratch, docs, id_col, index_col).withColumn(
        doc_col, F.greatest(as_column(size).cast("long"), F.lit(0))
    )
    preference = (
        F.log1p(doc_col)
        if preference is None
        else F.nanvl(as_column(preference).cast("double"), F.lit(0.0))
    )
    sampling_fields = F.struct(
        F.col(doc_col).alias("size"),
        # Quantize preferences in 4% steps to bound their cardinality.
        F.coalesce(F.pow(2, F.round(16 * F.log2(preference)) / 16), F.lit(0.0)).alias(
            "preference"
        ),
        (
            (
                F.shiftrightunsigned(
                    F.xxhash64(F.lit(config.seed), id_col, index_col), 12
                )
                + 0.5
            )
            / 2**52
        ).alias("draw"),
    )
    # Wrap the source in a struct to make the join key null-safe.
    sized = sized.withColumns(
        {key_col: F.struct(F.col(source_col).alias("name")), doc_col: sampling_fields}
    )
    doc_stats = scratch.save(
        sized.select(F.col(key_col).alias("source"), f"{doc_col}.*")
    )

    agg_exprs = [
        "sum(size) AS source_size",
        "count(*) AS n_rows",
        "ceil(sqrt(count(*))) AS n_bins",
    ]
    sources = scratch.save(doc_stats.groupBy("source").agg(*map(F.expr, agg_exprs)))
    sources = scratch.save(_with_targets(sources, config))
    join = _build_source_join(scratch, sources)
    sources = scratch.save(
        sources.join(_compute_sampling_scales(doc_stats, sources), "source", "left")
    )
    sources = scratch.save(
        sources.join(
            _compute_cutoffs(scratch, join(doc_stats, sources), join), "source", "left"
        )
    )

    planned = join(
        sized,
        sources.select("source", F.struct("*").dropFields("source")).toDF(
            key_col, params_col
        ),
    )
    doc, source = F.col(doc_col), F.col(params_col)
    extra_copy = F.when(_pareto_position(doc, source) < source["cutoff"], 1).otherwise(
        0
    )
    output_cols = {
        "size": doc["size"],
        "source_size": source["source_size"],
        "target": source["target"],
    }
    return planned.withColumns(
        output_cols | {"copies": (source["whole"] + extra_copy).cast("int")}
    ).drop(index_col, key_col, doc_col, params_col)


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | str, **options
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated by its ``copies`` count from ``plan_mix``."""
    row_col = unique_column_name(docs, "row")
    planned = plan_mix(docs.withColumn(row_col, F.struct("*")), config, size, **options)
    return planned.select(
        row_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select(f"{row_col}.*")


def _with_occurrence_index(
    scratch: Scratch, docs: DataFrame, id_col: str, index_col: str
) -> DataFrame:
    """Add an order-independent index to distinguish rows with duplicate ids, without shuffling the other rows."""
    key_col, count_col, batch_col = (
        unique_column_name(docs, prefix) for prefix in ("id", "n", "batch")
    )
    keyed = docs.withColumn(key_col, F.xxhash64(id_col))
    duplicate_keys = scratch.save(
        keyed.groupBy(key_col).count().where("count > 1").select(key_col)
    )
    if duplicate_keys.isEmpty():
        return docs.withColumn(index_col, F.lit(0).cast("long"))
    unique_docs = (
        keyed.join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
        .withColumn(index_col, F.lit(0).cast("long"))
    )
    duplicates = (
        keyed.join(duplicate_keys, key_col, "left_semi")
        .drop(key_col)
        .select(F.struct("*").alias(key_col))
    )
    duplicates = duplicates.groupBy(key_col).agg(F.count("*").alias(count_col))
    batches = duplicates.withColumn(
        batch_col, F.expr(f"explode(sequence(1, {count_col}, {_REPEATS_PER_TASK}))")
    )
    index_expr = f"explode(sequence({batch_col}, least({batch_col} + {_REPEATS_PER_TASK - 1}, {count_col}))) AS {index_col}"
    indexed = batches.repartition(F.col(key_col)[id_col], batch_col).selectExpr(
        key_col, index_expr
    )
    return unique_docs.union(
        indexed.select(f"{key_col}.*", F.xxhash64(F.to_json(key_col), index_col))
    )


def _build_source_join(scratch: Scratch, sources: DataFrame) -> _SourceJoin:
    """Build a join that avoids skew by broadcasting all sources if they fit, or only the largest ones otherwise."""
    spark = sources.sparkSession
    if estimate_broadcast_size(sources) <= BROADCAST_ROWS.get(spark):
        return lambda df, lookup: df.join(F.broadcast(lookup), lookup.columns[0])
    large_sources = sources.where(F.col("n_rows") > ROWS_PER_TASK.get(spark)).select(
        "source", "n_rows"
    )
    hot_sources = scratch.save(
        large_sources.orderBy(F.desc("n_rows")).limit(MAX_HOT_KEYS)
    )
    (n_rows,) = hot_sources.selectExpr("zeroifnull(sum(n_rows))").first()
    return lambda df, lookup: HotKeys(
        hot_sources.select("source").toDF(lookup.columns[0]), n_rows
    ).join(df, lookup)


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` size, its number of full copies (``whole``) and the ``remainder`` to sample."""
    name = F.col("source.name")
    if isinstance(config.weights, Mapping):
        weight_exprs = [
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        ]
        sources = sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    else:
        ordered = with_global_row_number(
            sources.withColumn("unnamed", name.isNull()), ["unnamed", "source"], "place"
        )
        weights = F.lit([float(weight) for weight in config.weights])
        sources = ordered.select(
            *sources.columns,
            weights[(F.col("place") - 1) % len(config.weights)].alias("weight"),
        )

    max_size = F.col("source_size") * float(config.max_copies)
    size_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = max_size <= F.col("weight") * size_per_weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            config.share * F.sum("source_size")
            - F.sum(F.when(is_capped, max_size).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped

    sources = sources.withColumn(
        "target", F.least(max_size, F.col("weight") * size_per_weight)
    ).drop("weight")
    sources = sources.withColumn(
        "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    return sources.withColumn("remainder", F.expr("target - whole * source_size"))


def _compute_sampling_scales(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the per-source ``scale`` at which the expected sample size equals the remainder.

    Inclusion probabilities are ``min(1, scale * preference)``. Each preference level gives a candidate scale by
    assuming that exactly the rows above it are capped at 1. A wrong assumption underestimates, so the maximum is used.
    """
    levels = (
        doc_stats.groupBy("source", "preference")
        .agg(F.sum("size").alias("size"))
        .join(sources, "source")
    )
    window = Window.partitionBy("source").orderBy("preference")
    capped_size = F.col("source_size") - F.sum("size").over(window)
    scale = F.try_divide(
        F.col("remainder") - capped_size,
        F.sum(F.col("size") * F.col("preference")).over(window),
    )
    return (
        levels.select("source", scale.alias("scale"))
        .groupBy("source")
        .agg(F.max("scale").alias("scale"))
    )


def _pareto_position(doc: Column, source: Column) -> Column:
    """Map a row's Pareto rank ``q`` to ``n_bins * q / (1 + q)``, from 0 (always sampled) to ``n_bins`` (never)."""
    inclusion_prob = F.least(
        F.greatest(source["scale"] * doc["preference"], F.lit(0.0)), F.lit(1.0)
    )
    q_numerator = doc["draw"] * (1 - inclusion_prob)
    q_denominator = (1 - doc["draw"]) * inclusion_prob
    return source["n_bins"] * (q_numerator / (q_numerator + q_denominator))


def _compute_cutoffs(
    scratch: Scratch, doc_stats: DataFrame, join: _SourceJoin
) -> DataFrame:
    """Compute the per-source cutoff position at which the total size of preceding rows is closest to the remainder.

    A histogram locates the bin containing the cutoff, and only that bin is sorted. A source with n rows has about
    sqrt(n) bins, so both windows hold about sqrt(n) rows. Rows with inclusion probability 1 or 0 tie at the two ends
    and are pre-aggregated, so their number does not affect the window size.
    """
    position = _pareto_position(
        F.struct("preference", "draw"), F.struct("scale", "n_bins")
    )
    ranked = doc_stats.select(
        "source", "size", "remainder", "n_bins", position.alias("position")
    )
    ranked = ranked.withColumn("bin", F.floor("position"))

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    bins = ranked.groupBy("source", "remainder", "bin").agg(F.sum("size").alias("size"))
    cutoff_bins = bins.withColumn("before", sum_preceding_sizes("bin")).where(
        "before < remainder AND remainder <= before + size"
    )
    cutoff_bins = scratch.save(
        cutoff_bins.selectExpr("source", "bin AS last_bin", "before")
    )
    candidates = join(ranked, cutoff_bins).where("bin = last_bin")
    candidates = candidates.groupBy(candidates.drop("size").columns).agg(
        F.sum("size").alias("size")
    )
    midpoint = F.col("before") + sum_preceding_sizes("position") + F.col("size") / 2
    candidates = candidates.withColumn("out", midpoint > F.col("remainder"))
    return candidates.groupBy("source").agg(
        F.expr("min(IF(out, position, least(bin + 1, n_bins))) AS cutoff")
    )
