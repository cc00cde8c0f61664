"""Mix sources to target weights using a domain, language and source hierarchy."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.llm.frames import (
    doc_key,
    repeat_documents,
    store,
    materialize_with_metrics,
    text_or_empty,
    with_duplicate_index,
    with_offset,
)
from celltide.operators.joins import join_dimension

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and size of a data mixture.

    Each weight is relative to the sibling nodes present in the corpus. Unlisted or null names
    default to weight 1, and weight 0 excludes a node. Sources missing from ``domains`` are
    assigned to the domain ``other``.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    # Token budget of the mixture; None uses the token count of the corpus.
    total_tokens: int | None = None
    # Maximum number of times a document may be sampled.
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if any(weight < 0 for level in self.weights for weight in level.values()):
            raise ValueError("weights must not be negative")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Sample documents for the mixture, returning one row per sampled document and epoch.

    The token budget is allocated top-down. Any budget a source cannot fill within ``max_epochs``
    is redistributed to other sources of the same language first, then to other languages or
    domains. Each leaf orders its documents with a separate seeded shuffle per epoch and takes the
    shortest prefix that meets its budget. Documents are never truncated, so a leaf overshoots by
    less than one document. If the corpus cannot meet the budget, it is used ``max_epochs`` times.

    ``n_tokens`` gives each document's size and defaults to its word count. Returns ``doc_id``,
    ``domain``, ``lang``, ``source``, ``epoch`` (zero-based), ``n_tokens``, ``token_offset``
    (within the leaf's token stream), ``leaf_budget`` and ``doc_key``.

    A null language or source forms its own branch. Documents with no tokens, such as null and
    empty texts, are never sampled. Duplicate rows and rows with a null id are treated as separate
    documents, each with its own position in the order. The result is independent of partitioning.
    Empty input returns no rows.
    """
    if n_tokens is None:
        n_tokens = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
    lang, source = (
        F.col(name).cast("string").alias(name) for name in ("lang", "source")
    )
    domain = _lookup(config.domains, source, OTHER_DOMAIN).alias("domain")
    leaf = F.struct(domain, lang, source).alias("leaf")
    doc_sizes = store(
        docs.select(_row_key(), leaf, n_tokens.cast("long").alias("n_tokens")), "sizes"
    )
    doc_sizes = doc_sizes.filter(F.col("n_tokens") > 0)

    budgets = _allocate_leaf_budgets(doc_sizes, config)
    budgeted = join_dimension(
        with_duplicate_index(doc_sizes), budgets, ["leaf"], salt_by="doc_key"
    )
    last_epoch = F.expr("(leaf_budget - 1) div leaf_tokens").cast("int")
    candidates = budgeted.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    candidates = candidates.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "epoch", "doc_key", "copy")
    )
    # Use sqrt(n) blocks of about sqrt(n) documents to keep both levels of the prefix sum small.
    block = F.floor((F.col("draw") / 2.0**64 + 0.5) * F.sqrt("leaf_documents"))
    order_cols = ["draw", "doc_key", "n_tokens"]
    ordered = with_offset(candidates, ["leaf", "epoch"], block, order_cols, "n_tokens")

    token_offset = F.col("epoch") * F.col("leaf_tokens") + F.col("offset")
    return ordered.filter(token_offset < F.col("leaf_budget")).select(
        "doc_key.doc_id",
        "leaf.*",
        "epoch",
        "n_tokens",
        token_offset.alias("token_offset"),
        "leaf_budget",
        "doc_key",
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return the full input rows selected by :func:`plan_mixture`, once per time sampled."""
    return repeat_documents(docs, plan_mixture(docs, config, n_tokens), _row_key())


def _row_key() -> Column:
    return doc_key(F.struct(text_or_empty(), F.to_json(F.struct("lang", "source"))))


def _lookup(mapping: Mapping[str, object], key: Column, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _allocate_leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``leaf_budget``, ``leaf_tokens`` and ``leaf_documents`` per ``leaf`` with a budget."""
    leaves = doc_sizes.groupBy("leaf").agg(
        F.sum("n_tokens").alias("leaf_tokens"), F.count("*").alias("leaf_documents")
    )
    leaves, metrics = materialize_with_metrics(
        leaves, "leaves", tokens=F.sum("leaf_tokens")
    )
    total_budget = (
        (metrics.tokens or 0) if config.total_tokens is None else config.total_tokens
    )

    level_cols = [F.col("leaf")[level] for level in LEVELS]
    weights = [
        _lookup(*level, 1.0) for level in zip(config.weights, level_cols, strict=True)
    ]
    leaves = leaves.filter(F.least(*weights) > 0)
    capacity = (F.sum("leaf_tokens") * config.max_epochs).alias("capacity")

    allocations = None
    for depth, weight in enumerate(weights):
        parent, node = (
            F.slice(F.array(*level_cols), 1, length) for length in (depth, depth + 1)
        )
        nodes = leaves.groupBy(parent.alias("parent"), node.alias("node"))
        nodes = nodes.agg(capacity, F.max(weight).alias("weight"))
        # Group siblings that saturate at the same rate to keep each parent's window partition
        # small: n distinct capacities require about n * n / 2 tokens.
        tiers = nodes.groupBy(
            "parent", (F.col("capacity") / F.col("weight")).alias("dry_at")
        )
        tiers = tiers.agg(
            F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight")
        )
        if allocations is None:
            tiers = tiers.withColumn("budget", F.lit(total_budget))
        else:
            tiers = tiers.join(allocations.toDF("parent", "budget"), "parent")
        share = F.least(F.col("capacity"), F.col("weight") * F.col("rate")).alias(
            "share"
        )
        allocations = nodes.join(_compute_allocation_rates(tiers), "parent").select(
            "node", share
        )

    budgets = leaves.withColumn("node", F.array(*level_cols)).join(allocations, "node")
    budgets = budgets.withColumn("leaf_budget", F.round("share").cast("long"))
    return store(
        budgets.filter(F.col("leaf_budget") > 0).drop("node", "share"), "leaf-budgets"
    )


def _compute_allocation_rates(tiers: DataFrame) -> DataFrame:
    """Compute each ``parent``'s ``rate``: tokens per unit weight for its unsaturated children.

    This is water-filling: siblings saturate in order of capacity per weight. Each tier gives a
    candidate rate by assuming all preceding tiers are saturated and dividing the remaining budget
    by the remaining weight. The highest candidate rate allocates the budget exactly.
    """
    parent_window = Window.partitionBy("parent")
    preceding_window = parent_window.orderBy("dry_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_capacity, prior_weight = (
        F.zeroifnull(F.sum(name).over(preceding_window))
        for name in ("capacity", "weight")
    )
    remaining_weight = F.greatest(
        F.sum("weight").over(parent_window) - prior_weight, F.col("weight")
    )
    candidate_rates = tiers.withColumn(
        "rate", (F.col("budget") - prior_capacity) / remaining_weight
    )
    return candidate_rates.groupBy("parent").agg(F.max("rate").alias("rate"))
