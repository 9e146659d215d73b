"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A sampling rate of, say, 1.4 gives each document in a source one copy, plus a second with probability 0.4. Independent
Bernoulli sampling would add variance to the source's total. Instead, documents with fractional probabilities are
paired, and expected word count is transferred randomly between them until one probability reaches 0 or 1. This
preserves each document's expectation and the pair's total. Each node of a reduction tree passes at most one unrounded
document to its parent, so a source of any size misses its target by at most half a document.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from brakesight.llm.documents import WORD, text_or_empty, uniform_draw
from brakesight.operators.joins import broadcast_if_small, null_safe_join
from brakesight.operators.ordering import (
    with_distributed_row_number,
    with_running_totals,
)
from brakesight.sources.workspace import materialise

_HAS_FRACTIONAL_PROBABILITY = "chance > 0 AND chance < 1"


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order of their names with the null source last."""
    return lit([float(weight) for weight in weights])[
        (col("position") - 1) % len(weights)
    ]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight_map = create_map(
        *[
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    return coalesce(weight_map[col("source")], lit(default))


def source_targets(
    sources: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target``: its weighted allocation of a budget of ``share`` times the total ``source_size``.

    Targets are capped at ``max_copies`` times the source's size; the excess is redistributed to the others by weight.
    """
    ranked = with_distributed_row_number(
        sources.withColumn("is_unnamed", isnull("source")), [], ["is_unnamed", "source"]
    )
    weighted = materialise(
        ranked.withColumns({"weight": weight, "cap": col("source_size") * max_copies})
    )
    # Water-filling: sources saturate in order of cap / weight. Treating all sources before a given one as capped yields
    # a candidate level (words per unit weight) for the rest, and the highest candidate is the correct level.
    active = weighted.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    levels = (budget - expr("running_cap - cap")) / expr(
        "total_weight - running_weight + weight"
    )
    level = (
        with_running_totals(active, [], ["full_at", "position"], ["cap", "weight"])
        .agg(F.max(levels))
        .first()[0]
    )
    return weighted.select(
        *sources.columns, least(col("weight") * (level or 0.0), "cap").alias("target")
    )


def pivotal_round(
    sizes: Sequence[int], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving each expectation and the size-weighted sum."""
    masses = [size * prob for size, prob in zip(sizes, probs, strict=True)]
    pivot = None
    for current, draw in enumerate(draws):
        if pivot is not None:
            total = masses[pivot] + masses[current]
            upper = min(sizes[pivot], total)
            lower = max(total - sizes[current], 0)
            receiver, donor = (
                (pivot, current)
                if draw * (upper - lower) < masses[pivot] - lower
                else (current, pivot)
            )
            masses[receiver] = min(sizes[receiver], total)
            masses[donor] = min(sizes[donor], total - masses[receiver])
        pivot = next(
            (i for i in (pivot, current) if i is not None and 0 < masses[i] < sizes[i]),
            None,
        )
    return [mass / size for mass, size in zip(masses, sizes, strict=True)]


def _round_node(members: pa.Table) -> pa.Table:
    # Pair the longest documents first, so that the one left unrounded tends to be short.
    members = members.sort_by(
        [("size", "descending"), ("doc_id", "ascending"), ("chance", "ascending")]
    )
    probs = pivotal_round(
        *(members[name].to_pylist() for name in ("size", "chance", "draw"))
    )
    return members.drop_columns(["chance", "draw"]).append_column(
        "chance", pa.array(np.array(probs))
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    node_rows: int = 1000,
) -> DataFrame:
    """Build a sampling plan with one row per input row.

    The columns are ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken``,
    the number of words sampled.

    ``weight`` comes from :func:`cycling_weights` or :func:`named_weights`. Each node of the reduction tree processes
    about ``node_rows`` rows. The result depends on the rows and the ``seed``, not on how they are partitioned.

    Rows without words get size 0 and no copies. A null source is treated as its own source. Rows with null or duplicate
    ids are planned individually. Empty input returns no rows, and other columns are ignored.
    """
    if node_rows < 2:
        raise ValueError("A node needs room for two rows.")
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    doc_sizes = materialise(
        docs.select(
            col("doc_id").cast("bigint"),
            col("source").cast("string"),
            size.alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / node_rows).alias("n_leaves"),
    )
    targets = source_targets(sources, weight, share, max_copies)
    n_sources, n_nodes = targets.agg(count("*"), F.max("n_leaves")).first()
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = null_safe_join(
        doc_sizes, broadcast_if_small(targets, n_sources), ["source"]
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        floor(rate).alias("copies"),
        pmod(xxhash64("doc_id", "size"), "n_leaves").alias("node"),
        (rate - floor(rate)).alias("chance"),
    )
    # Round the one fractional probability left at each source's root node to the nearest integer.
    copies = (col("copies") + F.round("chance")).cast("bigint")
    plan = _round_hierarchically(doc_rates, n_nodes or 1, node_rows, seed).withColumn(
        "copies", copies
    )
    return plan.drop("node", "chance").withColumn("taken", col("copies") * col("size"))


def _round_hierarchically(
    df: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round probabilities within each node (at most ``n_nodes`` per source), then round the rest in parent nodes."""
    draw = uniform_draw("doc_id", "size", lit(seed), lit(n_nodes))
    nodes = (
        df.filter(_HAS_FRACTIONAL_PROBABILITY)
        .withColumn("draw", draw)
        .groupBy("source", "node")
    )
    rounded = nodes.applyInArrow(_round_node, df.schema)
    if n_nodes > 1:
        parent_df = materialise(rounded).withColumn("node", expr(f"node div {fan_in}"))
        rounded = _round_hierarchically(parent_df, -(-n_nodes // fan_in), fan_in, seed)
    return df.filter(f"NOT ({_HAS_FRACTIONAL_PROBABILITY})").unionByName(rounded)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its ``copies`` in the plan. Ids must be unique; rows with a null id are dropped."""
    copy_counts = plan.filter("copies > 0").select(
        col("doc_id").alias("_id"), col("copies").alias("_copies")
    )
    joined = docs.select(struct("*").alias("row")).join(
        copy_counts, col("row.doc_id") == col("_id")
    )
    return joined.select(inline(array_repeat("row", col("_copies").cast("int"))))
