"""Tests that packing keeps every token exactly once and fills sequences within capacity limits."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellkpi.llm import jobs
from cellkpi.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from cellkpi.llm.tokenizing import tokenizer_path
from tests.llm.corpus import to_multiset, documents, reference_token_ids, generate_prose


def assert_valid_packing(
    placements: list[tuple[int, int, int]], config: PackingConfig
) -> int:
    """Validate (sequence_id, offset, length) placements and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(used <= limit for used, limit in zip(usage, config.capacity))
    return len(sequences)


def pack_brute_force(lengths: list[int], config: PackingConfig) -> list[int]:
    free_capacity, sequence_ids = {}, []
    for piece_index, length in enumerate(lengths):
        residuals = {
            seq_id: free - (length, 1, length**2)
            for seq_id, free in free_capacity.items()
        }
        scale = np.array(config.weights) / config.capacity
        norms = {
            seq_id: ((free * scale) ** 2).sum()
            for seq_id, free in residuals.items()
            if min(free) >= 0
        }
        best_id = min(norms, key=norms.get, default=piece_index)
        free_capacity[best_id] = free_capacity.get(
            best_id, np.array(config.capacity)
        ) - (length, 1, length**2)
        sequence_ids.append(best_id)
    return sequence_ids


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from(["norm", "dot"]))
def test_best_fit_respects_capacities_and_picks_smallest_residual_norm(lengths, rule):
    config = PackingConfig(32, 4, 256, weights=(1, 0.5, 0.25), rule=rule)
    sequence_ids, offsets = best_fit(np.array(lengths, int), config)
    assert_valid_packing(list(zip(sequence_ids, offsets, lengths)), config)
    assert rule == "dot" or sequence_ids.tolist() == pack_brute_force(lengths, config)


def test_weights_and_rule_determine_sequence_assignment():
    lengths = np.array([16, 6, 4, 4, 1])
    expected_prefix = [0, 1, 1, 1]

    def assign_last_piece(**config_kwargs) -> int:
        sequence_ids, _ = best_fit(lengths, PackingConfig(18, 4, **config_kwargs))
        assert sequence_ids[:4].tolist() == expected_prefix
        return sequence_ids[4]

    assert assign_last_piece(weights=(1, 0, 0)) == 0
    assert assign_last_piece(weights=(0, 1, 0)) == 1
    assert assign_last_piece(weights=(1, 1, 1), rule="dot") == 0


def test_oversized_piece_raises():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        best_fit(np.array([11]), PackingConfig(32, max_attention=100))


def test_plan_splits_only_long_documents_with_remainder_in_first_piece(spark, corpus):
    source, rows = corpus
    expected = []
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(jobs.BYTE_TOKENIZER, rows)
    ):
        token_ids = np.array([*token_ids, 2], "<u4")
        ends = range(len(token_ids), 0, -1024)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    plan = jobs.packing_plan(spark, source)
    assert [dtype for _, dtype in plan.dtypes] == ["bigint", "int", *["bigint"] * 5]
    placements = plan.collect()
    assert to_multiset(row[:5] for row in placements) == to_multiset(expected)
    num_sequences = assert_valid_packing(
        [(r.sequence_id, r.offset, r.length) for r in placements], PackingConfig()
    )
    assert (
        num_sequences
        <= 1.03 * math.ceil(sum(row.length for row in placements) / 1024) + 1
    )


def test_skewed_duplicate_rows_are_spread_across_groups_and_packed_efficiently(spark):
    config = PackingConfig(100, pieces_per_group=500)
    pieces = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 30, 1 + pmod(hash(id), 70)) AS length",
        "'extra' AS offset",
        "'extra' AS rank",
    )
    placements = pack_pieces(pieces, config).collect()
    num_sequences = assert_valid_packing(
        [(r.sequence_id, r.offset, r.length) for r in placements], config
    )
    assert len(placements) == 6_000 and {row.rank for row in placements} == {"extra"}
    single_group_ids, _ = best_fit(
        np.sort([row.length for row in placements])[::-1], config
    )
    assert num_sequences <= 1.005 * len(set(single_group_ids))


def test_assembled_sequences_concatenate_document_tokens_in_order(spark):
    rows = [(n, generate_prose(n, 3 + n)) for n in range(20)]
    config = PackingConfig(128, 3)
    pieces = split_into_pieces(
        documents(spark, rows), tokenizer_path(jobs.BYTE_TOKENIZER), 2, config
    )
    token_ids = reference_token_ids(jobs.BYTE_TOKENIZER, rows)
    sequences = assemble_sequences(pack_pieces(pieces, config)).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(20)
    )
    for row in sequences:
        expected = [
            token for doc_id in row.doc_ids for token in (*token_ids[doc_id], 2)
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected


def test_empty_input_returns_empty_plan(no_docs):
    assert jobs.pack_with_checksums(no_docs).isEmpty()
