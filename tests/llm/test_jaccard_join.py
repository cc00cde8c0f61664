import random
import re
from itertools import combinations

import pytest

from celltide.llm.components import connected_components
from celltide.llm.jaccard_join import (
    JoinSettings,
    choose_prefix_cutoff,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from celltide.llm.shingles import assign_blocks
from tests.llm.support import documents, random_text, random_words
from tests.support import make_df, sort_rows, collect_sorted


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def links(shingle_sets, threshold_pct=80):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and 100 * len(a & b) >= threshold_pct * len(a | b):
            yield i, j


def brute_force_groups(rows, threshold_pct=80):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in links(shingle_sets, threshold_pct):
        for member in (merged := groups[i] | groups[j]):
            groups[member] = merged
    doc_ids_per_group = (
        [rows[i][0] for i in group if rows[i][0] is not None] for group in groups
    )
    return sort_rows(
        (row[0], len(shingle_set), min(doc_ids, default=None))
        for row, shingle_set, doc_ids in zip(
            rows, shingle_sets, doc_ids_per_group, strict=True
        )
    )


def make_near_duplicates(seed):
    """Generate near-duplicate clusters by chaining random edits. Longer texts share a prefix."""
    rng, texts = random.Random(seed), []
    shared_prefix = random_words(rng, 12)
    for length, num_variants in [
        (1, 3),
        (4, 4),
        (8, 8),
        (9, 8),
        (20, 15),
        (45, 20),
        (90, 70),
        (300, 9),
    ]:
        cluster = [shared_prefix * (length > 20) + random_words(rng, length)]
        for _ in range(num_variants):
            words = list(rng.choice(cluster[: rng.choice([1, 1, 99])]))
            edit_pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
            words[edit_pos : edit_pos + rng.randint(0, 1)] = random_words(
                rng, rng.randint(0, 2)
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(boundary=0, crowd=2, segment=3, block_bytes=2000),
        JoinSettings(boundary=1000, crowd=10**6, segment=5, percent=60),
    ],
    ids=["by cost", "all heavy", "all light"],
)
def test_groups_match_brute_force(spark, settings):
    rows = make_near_duplicates(settings.segment)
    groups_df = find_near_duplicate_groups(documents(spark, rows), settings)
    expected = brute_force_groups(rows, settings.percent)
    assert collect_sorted(groups_df, "doc_id", "n_shingles", "component_id") == expected


def test_pairs_across_prefix_cutoff_match_brute_force(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.celltide.blockRows", 5)
    rows = make_near_duplicates(7)
    shingle_sets = [shingles(text) for _, text in rows]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    expected = {
        (*sorted((class_ids[i], class_ids[j])), len(shingle_sets[i] & shingle_sets[j]))
        for i, j in links(shingle_sets)
        if class_ids[i] != class_ids[j]
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), JoinSettings(boundary=18, segment=4)
    )
    assert collect_sorted(pairs_df, "class_id", "other_class_id", "n_common") == sorted(
        expected
    )
    assert collect_sorted(members_df, "doc_id", "class_id") == list(
        enumerate(class_ids)
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    long_text = random_text(random.Random(1), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b c d e f g h"),
        (5, "A\tB c d e f g h i"),
        (6, "k l m n o p q"),
        (7, "k l m n o p q r"),
        (8, "É"),
        (9, "é"),
        (10, "same row"),
        (10, "same row"),
        (None, "Same  row"),
        (None, "no id"),
        (4, "an id that is used twice"),
        (11, long_text),
        (12, long_text + " end"),
        (13, long_text[: len(long_text) // 2]),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    actual = collect_sorted(groups_df, "doc_id", "n_shingles", "component_id")
    assert actual == brute_force_groups(rows)
    assert {(5, 5, 4), (7, 4, 7), (2, 0, 2), (None, 1, 10), (None, 1, None)} <= set(
        actual
    )


def test_skewed_duplicates_are_spread_across_blocks_and_still_grouped(spark):
    text = random_text(random.Random(2), 40)
    rows = (
        [(None, text)] * 300
        + [(1, f"{text} more"), (2, "another text")]
        + [(3, None)] * 300
    )
    blocks_df, _ = assign_blocks(documents(spark, rows), block_bytes=4000)
    assert max(count for _, count in blocks_df.groupBy("block").count().collect()) < 60

    groups_df = find_near_duplicate_groups(
        documents(spark, rows), JoinSettings(block_bytes=4000)
    )
    assert collect_sorted(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_groups(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_prefix_cutoff_minimizes_total_cost():
    assert choose_prefix_cutoff([(2, 1, 4), (3, 9, 8), (4, 6, 10), (9, 90, 20)]) == 4
    assert choose_prefix_cutoff([(5, 10, 9)]) == choose_prefix_cutoff([]) == 0


def test_connected_components_merge_across_tasks(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    chain_edges = [(n, n + 1) for n in range(-20, 40)]
    star_edges = [(500, n) for n in range(480, 520)]
    edges = chain_edges + star_edges + [(900, 900)]
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        make_df(spark, "node long, other long", edges), edges_per_task=40
    )
    nodes_by_component = {}
    for node, component in collect_sorted(components_df, "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(-20, 41)),
        list(range(480, 520)),
    ]
