"""Test sequence packing against a sequential bin-packing reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesflow.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing,
)
from salesflow.llm.tokenizing import encode_documents, tokenizer_path
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose


def reference_bin_fills(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop(0))
        if paired_length := next(
            (
                candidate
                for candidate in large_lengths
                if fills[-1] + candidate <= capacity
            ),
            None,
        ):
            large_lengths.remove(paired_length)
            fills[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (fill for fill in fills if fill + length <= capacity), default=0
        ):
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


@given(st.lists(st.integers(1, 30) | st.integers(1, 6), max_size=150))
def test_plan_matches_sequential_reference(lengths):
    sequences = defaultdict(list)
    ranks = defaultdict(list)
    for step in plan_packing(Counter(lengths), 30):
        ranks[step.length] += range(step.first_rank, step.end_rank)
        for index in range(step.end_rank - step.first_rank):
            start = step.offset + index % step.each * step.length
            sequences[step.first_sequence + index // step.each] += range(
                start, start + step.length
            )
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in sequences.values()
    )
    assert sorted(map(len, sequences.values())) == reference_bin_fills(lengths, 30)


def test_plan_for_trillions_of_pieces_is_small():
    rng = random.Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(1, 10**10) for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_packing({31: 1}, 30)


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(2)
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    boundary_rows = [
        (300 + extra, " the" * (255 + extra), "web") for extra in (0, 1, 256)
    ]
    rows = (
        [(doc_id, prose(rng, rng.randint(1, 90)), "web") for doc_id in range(300)]
        + boundary_rows
        + make_edge_case_rows(900)
    )
    packed_df = pack_pieces(
        split_into_pieces(
            encode_documents(make_documents_df(spark, rows), tokenizer_file, 2), 256
        ),
        256,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            expected[doc_id, piece, start, ids[start:end].tobytes()] += 1
    packed_ids = [
        bytes(
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        )
        for row in pieces
    ]
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, ids)
            for row, ids in zip(pieces, packed_ids)
        )
        == expected
    )
    fills = sorted(len(ids) // 4 for ids in sequences.values())
    assert fills == reference_bin_fills([row.length for row in pieces], 256)
