"""Exact Jaccard self-join on word shingles, using a size-aware split into heavy and light sets.

Identical sets are deduplicated first. Two distinct sets that are similar share at least two of
their rarest shingles, the *prefix* (Wang, Li and Feng, 2012). Following Deng, Tao and Li (2018),
candidate pairs are generated in one of two ways:

- A *light* set enumerates every two-shingle subset of its prefix and is joined to the light sets
  that have the same subset.
- A *heavy* set scans the posting list of each shingle in its prefix and counts its co-occurrences
  with every set that is no larger.

The cutoff between light and heavy minimizes the estimated cost. All candidates are then verified
against their full sets; nothing is capped or sampled.

Long posting lists are split into segments that are scanned by different tasks. For grouping, the
sets in a long list are first compared with its most typical set, the *leader*. Matching sets share
a *label*, and sets with the same label never scan each other, which avoids quadratic cost on large
groups of near-duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.components import connected_components
from celltide.llm.frames import doc_key, select_documents, store
from celltide.llm.shingles import build_shingle_profiles
from celltide.operators.joins import join_dimension

SUBSET_SIZE = 2
# Beyond this prefix length, subsets would outnumber shingles 100 to 1, so such sets are heavy.
MAX_PREFIX_CUTOFF = 200


@dataclass(frozen=True)
class JoinSettings:
    """Join options. ``width`` and ``percent`` define similarity; the rest only tune performance."""

    width: int = 5
    percent: int = 80
    # Maximum prefix length of a light set; chosen by estimated cost if None.
    boundary: int | None = None
    # Posting lists with more sets than this are assigned a leader.
    crowd: int = 16
    # Number of sets from one posting list that are scanned by the same task.
    segment: int = 256
    # Bytes of text a task holds in memory while counting shingles.
    block_bytes: int = 6 * 2**20

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    A document's shingle set holds its distinct ``width``-word n-grams, after lowercasing A-Z and
    splitting on ASCII whitespace. A document with fewer words has one shingle containing them all.
    Two documents match if their Jaccard similarity is at least ``percent`` percent.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its group), ``doc_key``, and ``first_key``, the key of the group's first document.

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows match
    like any other exact duplicates. Null ids sort last, so ``component_id`` is null only if every
    id in the group is null. Texts are never truncated. Empty input returns no rows.
    """
    profiles, sets = _build_distinct_sets(docs, settings)
    leaders = _assign_leaders(_build_set_prefixes(sets, settings), settings)
    labelled_sets = sets.join(leaders, "set_id", "left").withColumn(
        "label", F.coalesce("leader", "set_id")
    )
    candidates = _generate_candidate_pairs(
        _build_set_prefixes(labelled_sets, settings), settings
    )
    edges = _verify_pairs(
        candidates, _build_set_prefixes(sets, settings), settings.percent
    )
    components = connected_components(
        edges.select("label", "other_label").toDF("node", "other")
    )

    labels = store(
        labelled_sets.select("digest", "first_key", F.col("label").alias("node")),
        "labels",
    )
    set_components = join_dimension(
        labels, components, ["node"], "left", salt_by="digest"
    )
    set_components = set_components.withColumn(
        "component", F.coalesce("component", "node")
    )
    first_keys = set_components.groupBy("component").agg(
        F.min("first_key").alias("first_key")
    )
    groups = join_dimension(
        set_components.drop("first_key"),
        store(first_keys, "firsts"),
        ["component"],
        salt_by="digest",
    )
    return _assign_group_ids(
        profiles, store(groups.select("digest", "first_key"), "groups"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the first document of each :func:`find_near_duplicate_groups` group, with all columns."""
    first_keys = find_near_duplicate_groups(docs, settings).select(
        F.col("first_key").alias("doc_key")
    )
    return select_documents(docs, first_keys.distinct(), doc_key())


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has one row per pair: ``class_id`` and ``other_class_id`` (the smallest
    document id for each set), ``n_common`` and ``similarity``. The second has ``doc_id``,
    ``n_shingles`` and ``class_id`` for every input row. Edge cases are handled as in
    :func:`find_near_duplicate_groups`, which is much cheaper when many texts are similar.
    """
    profiles, sets = _build_distinct_sets(docs, settings)
    prefixed_sets = _build_set_prefixes(sets, settings)
    candidates = _generate_candidate_pairs(
        prefixed_sets.withColumn("label", F.col("set_id")), settings
    )
    key_cols = "first_key", "other_first_key"
    pairs = _verify_pairs(candidates, prefixed_sets, settings.percent).select(
        F.least(*key_cols)["doc_id"].alias("class_id"),
        F.greatest(*key_cols)["doc_id"].alias("other_class_id"),
        "n_common",
        F.expr("n_common / (size + other_size - n_common)").alias("similarity"),
    )
    members = _assign_group_ids(
        profiles, sets.select("digest", "first_key"), "class_id"
    )
    return pairs, members.select("doc_id", "n_shingles", "class_id")


def choose_prefix_cutoff(costs: list[tuple[int, int, int]]) -> int:
    """Return the light-set prefix length cutoff that minimizes the estimated cost.

    ``costs`` holds one ``(prefix length, cost if light, cost if heavy)`` tuple per prefix length.
    """
    cutoff, savings, max_savings = 0, 0, 0
    for length, light_cost, heavy_cost in sorted(costs):
        savings += heavy_cost - light_cost
        if savings > max_savings:
            cutoff, max_savings = length, savings
    return cutoff


def _build_distinct_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return all shingle profiles, and one row per set that may have a duplicate or a match."""
    profiles = build_shingle_profiles(
        docs, settings.width, settings.percent, settings.block_bytes
    )
    profiles = store(profiles, "shingle-profiles")
    sets = (
        profiles.filter(F.isnotnull("digest"))
        .groupBy("digest", F.col("n_shingles").alias("size"), "holders")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_key").alias("first_key"),
            F.max("typicality").alias("typicality"),
            F.first("shared", ignorenulls=True).alias("shared"),
        )
        # A set whose shingles recur only in its exact duplicates cannot match another set.
        .withColumn(
            "shared", F.when(F.col("holders") > F.col("copies"), F.col("shared"))
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    return profiles, store(sets, "shingle-sets")


def _assign_group_ids(
    profiles: DataFrame, first_keys: DataFrame, output_col: str
) -> DataFrame:
    """Return each document with its digest's ``first_key``, and that key's id as ``output_col``."""
    documents = profiles.select("doc_key", "n_shingles", "digest")
    singletons = documents.filter(F.isnull("digest")).withColumn(
        "first_key", F.col("doc_key")
    )
    docs_with_digest = documents.filter(F.isnotnull("digest"))
    members = singletons.unionByName(
        join_dimension(docs_with_digest, first_keys, ["digest"], salt_by="doc_key")
    )
    group_id = F.col("first_key.doc_id").alias(output_col)
    return members.select(
        "doc_key.doc_id", "n_shingles", group_id, "doc_key", "first_key"
    )


def _build_set_prefixes(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Keep the sets that may match, and add ``n_shared`` and the ``prefix`` of shared shingles."""
    min_overlap = F.expr(f"(size * {settings.percent} + 99) div 100")
    prefix_length = (F.size("shared") - min_overlap + SUBSET_SIZE).cast("int")
    return sets.filter(F.isnotnull("shared")).withColumns(
        {"n_shared": F.size("shared"), "prefix": F.slice("shared", 1, prefix_length)}
    )


def _assign_leaders(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``set_id`` and ``leader`` for sets matching a long posting list's most typical set."""
    postings = sets.select("set_id", "typicality", F.explode("prefix").alias("key"))
    list_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"),
        F.max_by("set_id", "typicality").alias("other_set_id"),
    )
    long_lists = store(
        list_stats.filter(F.col("length") > settings.crowd), "crowded-lists"
    )
    postings_with_leader = join_dimension(
        postings, long_lists, ["key"], salt_by="set_id"
    )
    pairs = (
        postings_with_leader.select("set_id", "other_set_id")
        .filter("set_id != other_set_id")
        .distinct()
    )
    matches = _verify_pairs(store(pairs, "leader-candidates"), sets, settings.percent)
    leader = F.max_by("other_set_id", "other_typicality").alias("leader")
    return store(matches.groupBy("set_id").agg(leader), "leaders")


def _generate_candidate_pairs(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return pairs of sets with different labels that pass the prefix and positional filters."""
    prefixes = store(
        sets.select("set_id", "label", "size", "n_shared", "prefix"), "prefixes"
    )
    # Positional filter: the position of either of a pair's first two common shingles bounds overlap.
    max_overlap = (F.col("n_shared") - F.col("place") + SUBSET_SIZE - 1).alias("reach")
    posting_cols = [
        "set_id",
        "label",
        "size",
        F.size("prefix").alias("length"),
        "place",
        max_overlap,
    ]
    pair_cols = ["set_id", "label", "other_set_id", "other_label"]

    shingles = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    shingle_index = _build_inverted_index(
        shingles.select(*posting_cols, F.col("shingle").alias("key"))
    )
    cutoff = settings.boundary
    if cutoff is None:
        cutoff = choose_prefix_cutoff(_estimate_prefix_costs(shingle_index))

    heavy_hits = _scan_posting_lists(
        shingle_index.filter(F.col("length") > cutoff), shingle_index, settings
    )
    candidates = (
        heavy_hits.groupBy(pair_cols)
        .count()
        .filter(F.col("count") >= SUBSET_SIZE)
        .select(pair_cols)
    )
    if cutoff >= SUBSET_SIZE:
        earlier_shingle = F.explode(F.slice("prefix", 1, F.col("place"))).alias(
            "earlier"
        )
        subsets = shingles.filter(F.size("prefix") <= cutoff).select(
            *posting_cols, "shingle", earlier_shingle
        )
        keyed_subsets = subsets.withColumn("key", F.xxhash64("earlier", "shingle"))
        subset_index = _build_inverted_index(keyed_subsets.drop("earlier", "shingle"))
        candidates = candidates.union(
            _scan_posting_lists(subset_index, subset_index, settings)
            .select(pair_cols)
            .distinct()
        )
    return store(candidates, "candidates")


def _build_inverted_index(postings: DataFrame) -> DataFrame:
    """Keep postings whose list has multiple labels, and add the list's majority and minority sizes.

    ``majority`` counts the sets with the list's most frequent label, and ``minority`` the rest.
    """
    label_counts = postings.groupBy("key", "label").count()
    list_stats = label_counts.groupBy("key").agg(
        F.max_by("label", "count").alias("majority_label"),
        F.max("count").alias("majority"),
        (F.sum("count") - F.max("count")).alias("minority"),
    )
    multi_label_lists = store(list_stats.filter(F.col("minority") > 0), "list-sizes")
    inverted_index = join_dimension(
        postings, multi_label_lists, ["key"], salt_by="set_id"
    )
    inverted_index = inverted_index.withColumn(
        "in_majority", F.col("label") == F.col("majority_label")
    )
    return store(inverted_index.drop("majority_label"), "inverted-lists")


def _estimate_prefix_costs(postings: DataFrame) -> list[tuple[int, int, int]]:
    """Estimate, per prefix length, the rows written and read if its sets are light and if heavy.

    A heavy set reads the posting lists of its shingles. A light set writes its subsets and reads
    their posting lists. Shingles overlap and tend to co-occur, so a subset's list length is
    estimated by its upper bound: the list length of its rarer shingle.
    """
    scan_cost = (
        1
        + F.col("minority")
        + F.when(F.col("in_majority"), 0).otherwise(F.col("majority"))
    )
    subsets_per_posting = F.col("length") - 1 - F.col("place")
    by_length = postings.filter(F.col("length") <= MAX_PREFIX_CUTOFF).groupBy("length")
    return by_length.agg(
        F.sum(scan_cost * subsets_per_posting), F.sum(scan_cost)
    ).collect()


def _scan_posting_lists(
    probes: DataFrame, postings: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return a row for each posting list that a probe set shares with a smaller set it may match.

    Minority segments are numbered up from 0 and majority segments down from -1. Sets in the
    majority scan only the minority segments.
    """
    n_minority_segments = F.ceil(F.col("minority") / settings.segment)
    n_majority_segments = F.ceil(F.col("majority") / settings.segment)
    set_hash = F.xxhash64("set_id")
    in_majority = F.col("in_majority")
    segment_id = F.when(
        in_majority, -1 - F.pmod(set_hash, n_majority_segments)
    ).otherwise(F.pmod(set_hash, n_minority_segments))
    segments_to_scan = F.sequence(
        F.when(in_majority, 0).otherwise(-n_majority_segments), n_minority_segments - 1
    )

    postings = postings.withColumn("segment", segment_id)
    other_postings = _with_other_prefix(
        postings, "set_id", "label", "size", "length", "reach"
    )
    cooccurrences = probes.withColumn("segment", F.explode(segments_to_scan)).join(
        other_postings, ["key", "segment"]
    )
    return cooccurrences.filter(
        (F.col("label") != F.col("other_label"))
        & F.expr(
            "length > other_length OR length = other_length AND set_id > other_set_id"
        )
        & _meets_jaccard_threshold(F.least("reach", "other_reach"), settings.percent)
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Keep the matching (``set_id``, ``other_set_id``) pairs, adding ``n_common`` and both sets."""
    sets = sets.select("set_id", "size", "shared", "typicality", "first_key")
    other_sets = _with_other_prefix(sets, *sets.columns)
    with_left_set = join_dimension(pairs, sets, ["set_id"], salt_by="other_set_id")
    with_both_sets = join_dimension(
        with_left_set, other_sets, ["other_set_id"], salt_by="set_id"
    )
    with_overlap = with_both_sets.withColumn(
        "n_common", F.size(F.array_intersect("shared", "other_shared"))
    )
    return with_overlap.filter(
        _meets_jaccard_threshold(F.col("n_common"), threshold_percent)
    )


def _meets_jaccard_threshold(overlap: Column, threshold_percent: int) -> Column:
    union_size = F.col("size") + F.col("other_size") - overlap
    return 100 * overlap.cast("long") >= threshold_percent * union_size


def _with_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in columns})
