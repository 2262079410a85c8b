"""Upsample or downsample documents so that each source gets its target share of the words."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from changeloom.llm.frames import join_decisions, deduplicate_by_id
from changeloom.llm.words import WORD_PATTERN
from changeloom.operators.running import sum_after, sum_before, with_running_aggregates
from changeloom.operators.skew import lookup_with_auto_broadcast
from changeloom.storage import Staged, stage

Weights = Mapping[str | None, float] | Sequence[float]

# Approximate number of documents per node in a source's reduction tree.
_FAN_IN = 64


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    Sizes are word counts. ``budget`` times the total word count is allocated to sources by weight.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.
    ``weights`` either maps sources to weights (unlisted sources get zero) or is a sequence that is
    cycled over the sources in code point order.

    A document's expected number of copies is ``target / source_size``. Pivotal sampling rounds this
    to an integer: two documents randomly redistribute their fractional mass (in words), preserving
    the sum and each expectation, until one is selected or rejected. The other carries the residual
    up a reduction tree. Only a source's final residual is rounded off, so the source misses its
    target by at most half a document. Random draws are hashes of ids and ``seed``, so results are
    deterministic regardless of input partitioning.

    A null source is treated as a separate source and sorts last. Documents with no words, including
    null texts, are never sampled. Duplicate ids count once and null ids are dropped.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, budget or max_epochs"
        )
    n_words = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    # Wrap the source in a struct to make it a null-safe join key.
    doc_sizes = stage(
        deduplicate_by_id(docs, "doc_id").select(
            "doc_id", struct("source").alias("origin"), n_words.alias("size")
        )
    ).rows
    sources = _allocate_source_targets(doc_sizes, weights, budget, max_epochs)

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = lookup_with_auto_broadcast(doc_sizes, sources, ["origin"]).withColumn(
        "rate", rate
    )
    max_source_docs = sources.rows.agg(F.max("n_docs")).first()[0] or 1
    extra_copies = _sample_fractional_copies(
        doc_rates, max_source_docs, seed
    ).withColumn("extra", lit(1))
    copies = (floor("rate") + zeroifnull("extra")).cast("int")
    return doc_rates.join(extra_copies.hint("merge"), "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row of ``docs`` according to the plan and shuffle to spread out the copies."""
    copy_counts = plan.filter("copies > 0").select("doc_id", "copies")
    replicated = join_decisions(
        deduplicate_by_id(docs, "doc_id"), copy_counts, "doc_id"
    ).select("row", explode(sequence(lit(1), "copies")).alias("copy"))
    shuffle_key = xxhash64(lit(seed), "row.doc_id", "copy")
    return (
        replicated.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select("row.*")
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_cycle = lit([float(weight) for weight in weights])
        return weight_cycle[(col("source_no") % len(weights)).cast("int")]
    source = col("origin.source")
    cases = (
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> Staged:
    """Allocate the budget by water-filling: sources saturate in order of capacity per unit weight."""
    totals = doc_sizes.groupBy(
        "origin", isnull("origin.source").alias("is_unnamed")
    ).agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
    numbered = with_running_aggregates(
        totals, [], ["is_unnamed", "origin"], source_no=sum_before(lit(1))
    )
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    weighted = numbered.withColumn("weight", _source_weight(weights))
    sources = stage(
        with_running_aggregates(
            weighted.withColumn("full_at", zeroifnull(try_divide(capacity, weight))),
            [],
            ["full_at", "source_no"],
            room_before=sum_before(when(weight > 0, capacity)),
            weight_after=sum_after(weight),
        )
    )
    total_words = sources.rows.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit weight if only the preceding sources are saturated; the maximum is the true level.
    remaining_budget = budget * total_words - col("room_before")
    candidate_level = try_divide(remaining_budget, weight + col("weight_after"))
    fill_level = sources.rows.agg(F.max(candidate_level)).first()[0] or 0.0
    target = least(capacity.cast("double"), weight * fill_level).alias("target")
    columns = "origin", "source_no", "source_size", "n_docs", target
    return Staged(sources.rows.select(*columns), sources.size)


def _sample_fractional_copies(
    doc_rates: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Return the ids of documents whose fractional copy is rounded up to a full copy."""
    leaf = pmod(xxhash64(lit(seed), "doc_id"), ceil(col("n_docs") / _FAN_IN))
    mass = col("rate") % 1 * col("size")
    residual = struct("doc_id", "size", mass.alias("mass"))
    undecided = doc_rates.filter(mass > 0).select(
        "source_no", leaf.alias("node"), residual.alias("rest")
    )
    selected_dfs = []
    while _FAN_IN ** len(selected_dfs) < max_source_docs:
        node_results = (
            undecided.groupBy("source_no", "node")
            .agg(sort_array(collect_list("rest")).alias("entrants"))
            .select(
                "source_no",
                "node",
                inline(array(_run_pivotal_sampling(len(selected_dfs), seed))),
            )
        )
        selected_dfs.append(
            node_results.select(explode_outer("winners").alias("doc_id"))
        )
        undecided = node_results.selectExpr(
            "source_no", f"node DIV {_FAN_IN} AS node", "rest"
        )
    selected_dfs.append(
        undecided.filter("2 * rest.mass >= rest.size").select("rest.doc_id")
    )
    return reduce(DataFrame.union, selected_dfs)


def _run_pivotal_sampling(tree_level: int, seed: int) -> Column:
    """Sample a node's candidates pairwise; return selected ids (``winners``) and residual (``rest``)."""

    def sample_pair(state: Column, candidate: Column) -> Column:
        pivot = state["rest"]
        mass = pivot["mass"] + candidate["mass"]
        min_mass = greatest(mass - candidate["size"], lit(0))
        max_mass = least(mass, pivot["size"])
        draw = xxhash64(lit(seed), lit(tree_level), candidate["doc_id"]) / 2.0**64 + 0.5

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            recipient_selected = _sampling_state(
                donor.withField("mass", mass - recipient["size"]),
                array_append(state["winners"], recipient["doc_id"]),
            )
            donor_rejected = _sampling_state(
                recipient.withField("mass", mass), state["winners"]
            )
            return when(mass >= recipient["size"], recipient_selected).otherwise(
                donor_rejected
            )

        is_pivot_recipient = draw * (max_mass - min_mass) < pivot["mass"] - min_mass
        return when(is_pivot_recipient, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    candidates = col("entrants")
    initial_state = _sampling_state(candidates[0], array().cast("array<bigint>"))
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, sample_pair
    )


def _sampling_state(residual: Column, selected_ids: Column) -> Column:
    return struct(residual.alias("rest"), selected_ids.alias("winners"))
