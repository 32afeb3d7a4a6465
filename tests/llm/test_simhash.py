"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from cellkpi.llm import components, jobs, simhash
from cellkpi.runtime.local import create_local_dataframe
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, generate_prose
from tests.support import get_physical_plan


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(
    fingerprints: list[int], max_distance: int
) -> list[set[int]]:
    """Group distinct fingerprints into connected components by pairwise Hamming distance."""
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    source, rows = corpus
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    expected = []
    for group in find_connected_components([value for _, value in fingerprints], 4):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    assert to_multiset(jobs.near_duplicate_groups(spark, source)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_distance", [1, 4, 5])
def test_preserves_connectivity_in_chains_and_skewed_blocks(
    spark, max_distance, monkeypatch, as_if_large
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_BLOCK", 12)
    monkeypatch.setattr(simhash, "VISITORS_AT_ONCE", 5)
    rng = random.Random(max_distance)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], max_distance))
    anchors = [rng.getrandbits(64) for _ in range(200)]
    neighbours = [
        flip_bits(value, rng.randint(max_distance - 1, max_distance + 1))
        for value in anchors
    ]
    dense_cluster = [flip_bits(centre, rng.randint(0, 7)) for _ in range(400)]
    values = {
        value - 2**63 for value in (*chain, *anchors, *neighbours, *dense_cluster)
    }
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    groups = find_connected_components(values, max_distance)
    expected = [
        (value, min(group)) for group in groups for value in group if value > min(group)
    ]
    assert to_multiset(
        components.find_component_roots(simhash.links(fingerprints_df, max_distance))
    ) == to_multiset(expected)


def test_components_merge_across_tasks_and_flushes(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 10)
    path = random.Random(0).sample(range(150), 150)
    edges = [*zip(path, path[1:]), *((2_000, leaf) for leaf in range(1_000, 1_200))]
    expected = [
        *((n, 0) for n in range(1, 150)),
        *((n, 1_000) for n in range(1_001, 1_200)),
    ]
    roots_df = components.find_component_roots(
        create_local_dataframe(spark, edges, components.EDGE_SCHEMA)
    )
    assert to_multiset(roots_df) == to_multiset([*expected, (2_000, 1_000)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, as_if_large
):
    long_text = generate_prose(50, 2_000)
    duplicates = [
        (100, long_text),
        (101, long_text.upper()),
        (102, f"{long_text} more"),
        (None, long_text),
    ]
    docs = documents(
        spark,
        [*make_edge_case_rows(), *duplicates, *[(None, generate_prose(51, 40))] * 3],
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    unique_rows = {row for row in make_edge_case_rows() if row[0] not in (1, 2)}
    assert deduped_df.columns == docs.columns
    assert len(re.findall("Exchange .*_work1", get_physical_plan(deduped_df))) == 1
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [*unique_rows, duplicates[0], (None, generate_prose(51, 40))]
    )


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.simhash_groups(no_docs).isEmpty()
