"""Mix sources to target weights by allocating a token budget hierarchically: domain, language, source.

Only DataFrame operations are used, and the texts are never shuffled as long as the table of sources
can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from reelmill.llm.corpus import text
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import with_running_total
from reelmill.sources.storage import materialize

LEVELS = ("domain", "lang", "source")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """The target weights and token budget of a data mix.

    A parent's budget is split among its children in proportion to their weights. ``weights`` is keyed
    by level and name; unlisted nodes default to 1, and weight 0 excludes a node. The budget is
    ``budget_tokens`` if set, otherwise ``budget_share`` of the corpus. No document is used more than
    ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(f"Weights are given by {LEVELS}, not by {sorted(unknown)}")
        if any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("A weight cannot be negative")

    def weight(self, level: str) -> Column:
        """Return the weight of the node named in the column ``level``."""
        return _lookup_or_default(
            {name: float(w) for name, w in self.weights.get(level, {}).items()},
            level,
            1.0,
        )


def count_words() -> Column:
    """Count a document's words, split on ASCII whitespace. This is the default token count."""
    return regexp_count(text(), lit(_WORD_PATTERN)).cast("long")


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    tokens: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return the sampled documents with all their columns, once for each epoch (from 0) that uses them.

    Each leaf of the tree gets a quota (see ``plan_quotas``) and iterates over its documents in a
    different seeded order each epoch. It takes the shortest prefix that reaches the quota, so it
    overshoots by less than one document. The sample does not depend on the partitioning.

    ``tokens`` is a document's token count; the default is ``count_words()``. A null ``lang`` or ``source``
    is treated as an empty string. Documents without tokens are never selected, and long ones are never
    truncated, even beyond the leaf's quota. Rows of a leaf with the same ``doc_id``, including null, are
    all counted and are selected together. The epoch is written to ``epoch_column``, if given, and
    replaces any input column of that name.
    """
    docs = docs.filter(text().rlike(_WORD_PATTERN) if tokens is None else tokens > 0)
    tokens = count_words() if tokens is None else tokens.cast("long")
    token_counts = materialize(
        docs.select("doc_id", *_path(config), tokens.alias("tokens"))
    )
    leaves = materialize(
        plan_quotas(token_counts, config).select(
            _leaf_key(*LEVELS),
            expr("quota div tokens").alias("full_epochs"),
            (col("quota") % col("tokens")).alias("rest"),
        )
    )
    rank = xxhash64(lit(config.seed), "full_epochs", "doc_id")

    partial_epoch_leaves = leaves.filter("rest > 0")
    keyed_counts = token_counts.select("doc_id", _leaf_key(*LEVELS), "tokens")
    candidates = lookup_join(
        keyed_counts, partial_epoch_leaves, "leaf", spread_by=["doc_id"]
    )
    tokens_by_rank = candidates.groupBy("leaf", rank.alias("rank"), "rest").agg(
        F.sum("tokens").alias("tokens")
    )
    prefix = with_running_total(
        tokens_by_rank, ["rank"], col("tokens"), ["leaf"]
    ).filter("total_before < rest")
    cutoffs = leaves.join(
        prefix.groupBy("leaf").agg(F.max("rank").alias("last_rank")), "leaf", "left"
    )

    keyed_docs = docs.select(
        "doc_id", _leaf_key(*_path(config)), struct("*").alias("document")
    )
    n_epochs = col("full_epochs") + coalesce(
        (rank <= col("last_rank")).cast("long"), lit(0)
    )
    selected = lookup_join(keyed_docs, cutoffs, "leaf", spread_by=["doc_id"]).filter(
        n_epochs > 0
    )
    doc_epochs = selected.select(
        "document", explode(sequence(lit(0), n_epochs.cast("int") - 1)).alias("epoch")
    )
    if epoch_column:
        doc_epochs = doc_epochs.withColumn(
            "document", col("document").withField(epoch_column, col("epoch"))
        )
    return doc_epochs.select("document.*")


def plan_quotas(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each leaf's ``tokens`` and ``quota`` from ``(domain, lang, source, tokens)`` rows.

    A node's supply is the token count of its leaves, times ``max_epochs``. Any shortfall is redistributed
    to its siblings by weight. Only when all siblings are exhausted does the shortfall propagate to the
    parent's siblings. A budget that exceeds the total supply allocates all of it.
    """
    is_included = least(*map(config.weight, LEVELS)) > 0
    leaves = materialize(
        token_counts.groupBy(*LEVELS)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "supply", when(is_included, col("tokens") * config.max_epochs).otherwise(0)
        )
    )
    budget = config.budget_tokens
    if budget is None:
        budget = config.budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)

    quotas = None
    for depth, level in enumerate(LEVELS):
        parent_cols = list(LEVELS[:depth])
        nodes = (
            leaves.filter("supply > 0")
            .groupBy(*parent_cols, level)
            .agg(F.sum("supply").alias("supply"))
        )
        nodes = (
            nodes.join(quotas, parent_cols)
            if parent_cols
            else nodes.withColumn("quota", lit(float(budget)))
        )
        quotas = _allocate_quota(
            nodes.withColumn("weight", config.weight(level)), parent_cols, level
        )
    quota = coalesce(F.round("quota").cast("long"), lit(0)).alias("quota")
    return leaves.join(quotas, list(LEVELS), "left").select(*LEVELS, "tokens", quota)


def _allocate_quota(nodes: DataFrame, parent_cols: list[str], level: str) -> DataFrame:
    """Split the parent's ``quota`` by water-filling: a node gets its weight times a common rate, up to its supply.

    Siblings are exhausted in order of supply per weight. Assuming the first i are exhausted gives a rate
    for the rest that is never too high and is exact for some i, so the maximum is the true rate.
    """
    supply, weight = col("supply"), col("weight")
    sibling_window = Window.partitionBy(*parent_cols or ["quota"])
    cumulative_window = sibling_window.orderBy(supply / weight, level).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_quota = col("quota") - F.sum(supply).over(cumulative_window) + supply
    remaining_weight = (
        F.sum(weight).over(sibling_window)
        - F.sum(weight).over(cumulative_window)
        + weight
    )
    nodes_with_rate = nodes.withColumn(
        "rate", remaining_quota / greatest(remaining_weight, weight)
    )
    quota = least(supply.cast("double"), F.max("rate").over(sibling_window) * weight)
    return nodes_with_rate.select(*parent_cols, level, quota.alias("quota"))


def _path(config: MixConfig) -> list[Column]:
    lang, source = (
        coalesce(col(name).cast("string"), lit("")) for name in ("lang", "source")
    )
    domain = _lookup_or_default(config.domain_of_source, source, config.default_domain)
    return [
        column.alias(level) for column, level in zip((domain, lang, source), LEVELS)
    ]


def _leaf_key(*path: Column | str) -> Column:
    return to_json(array(*path)).alias("leaf")


def _lookup_or_default(mapping: Mapping, key: Column | str, default: object) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(map_col, key), lit(default))
