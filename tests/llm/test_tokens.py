"""Test token counts, sequence packing and token files against the ``tokenizers`` library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmill.llm import queries
from reelmill.llm.elias_fano import EliasFano
from reelmill.llm.packing import (
    Piece,
    Window,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
)
from reelmill.llm.token_counts import (
    MergeTable,
    PieceCounter,
    TokenCounter,
    count_tokens,
)
from reelmill.llm.token_files import TokenShard, read_token_files, write_token_files
from reelmill.llm.vocabulary import Encoder, tokenizer_path
from tests.compare import get_physical_plan, rows_of
from tests.llm.rows import EDGE_CASE_TEXTS, documents, generate_zipf_words

BYTES, WORDS = map(tokenizer_path, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER))
SENTENCEPIECE_MODEL_PATH = tokenizer_path("piece_bpe_32k.model")
TEXT_FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u3000\u0085\x1c'aA1.,!$é×\u0301Σİ東",
    "'s",
    "ll",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(
    path: str, texts: list[str | None], *suffix_ids: int
) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, *suffix_ids] for encoding in encodings]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(Path(sample_dir) / "documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_chunked_encoding_matches_full_text_ids_and_counts(path):
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    counter = TokenCounter(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
            | st.text(),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            [*tokens, 7] for tokens in expected
        ]
        assert counter.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    assert_matches_reference()


def test_overlapping_pairs_merge_left_to_right_within_each_sequence():
    table = MergeTable(
        {"a": 0, "b": 1, "aa": 2, "ab": 3, "aaaa": 4},
        [["a", "a"], ["a", "b"], ["aa", "aa"]],
    )
    sequences = ["aaaaa", "aaab", "aab", "a", "", "b", "baaaab"]
    symbols = np.array(["ab".index(letter) for letter in "".join(sequences)])
    lengths = np.array(list(map(len, sequences)))
    assert table.surviving_symbols(symbols, lengths).tolist() == [2, 2, 2, 1, 0, 1, 3]


def test_long_word_token_count_matches_reference():
    word = "".join(random.Random(0).choices("etaoinshrdlu", k=40_000))
    counter = TokenCounter(Path(BYTES).read_text(encoding="utf-8"))
    assert counter.count(pa.array([word])).tolist() == list(
        map(len, reference_token_ids(BYTES, [word]))
    )


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "no id")]
    counts = count_tokens(documents(spark, rows), BYTES)
    ids = reference_token_ids(BYTES, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, ids)
    ]
    assert Counter(rows_of(counts)) == Counter(expected)
    assert "Exchange" not in get_physical_plan(counts)
    assert count_tokens(documents(spark, []), BYTES).count() == 0


def test_sample_token_counts_match_reference(spark, sample_dir, sample_texts):
    ids = reference_token_ids(BYTES, list(sample_texts.values()))
    expected = [
        (i, len(text.encode()), len(tokens), len(tokens) > 512)
        for (i, text), tokens in zip(sample_texts.items(), ids)
    ]
    assert rows_of(queries.token_counts(spark, sample_dir)) == expected


def test_piece_counts_match_sentencepiece(sample_texts):
    reference = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)
    counter = PieceCounter(Path(SENTENCEPIECE_MODEL_PATH).read_bytes())
    fragments = st.sampled_from(
        [*TEXT_FRAGMENTS, *"\u2581=-*🦩", "<s>", "<0x41>", " " * 15, "an", "ana"]
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(fragments, max_size=30).map("".join) | st.text() | st.text("an ."),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert counter.count(pa.array(texts, pa.string())).tolist() == [
            len(reference.encode(t)) for t in texts
        ]

    assert_matches_reference()
    texts = [
        *sample_texts.values(),
        *(char * n for char in " =-.a0*" for n in range(70)),
    ]
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, reference.encode(texts))
    )


def test_counts_tokens_in_edge_case_rows_with_sentencepiece_model(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "<s>")]
    reference = SentencePieceProcessor(SENTENCEPIECE_MODEL_PATH)
    expected = [
        (i, len((text or "").encode()), len(reference.encode(text or "")))
        for i, text in rows
    ]
    assert Counter(
        rows_of(count_tokens(documents(spark, rows), SENTENCEPIECE_MODEL_PATH))
    ) == Counter(expected)
    assert count_tokens(documents(spark, []), SENTENCEPIECE_MODEL_PATH).count() == 0


def test_long_windows_fill_from_shorter_tiers_and_remaining_pieces_keep_their_tier():
    windows = list(fill_windows([22, 5, 4, 3, 3, 2, 1], (4, 8)))
    assert windows == [
        Window(8, [Piece(8, 0, 0)]),
        Window(8, [Piece(8, 0, 8)]),
        Window(8, [Piece(6, 0, 16), Piece(2, 5, 0)]),
        Window(8, [Piece(5, 1, 0), Piece(3, 4, 0)]),
        Window(4, [Piece(4, 2, 0)]),
        Window(4, [Piece(3, 3, 0), Piece(1, 6, 0)]),
    ]
    assert list(fill_windows([7, 3], (4, 8))) == [
        Window(8, [Piece(7, 0, 0), Piece(1, 1, 0)]),
        Window(4, [Piece(2, 1, 1)]),
    ]


def test_steps_have_single_context_length_and_balanced_cost():
    rng = random.Random(1)
    windows = list(
        fill_windows([int(2000 ** rng.random()) for _ in range(6000)], (256, 1024))
    )
    steps = defaultdict(list)
    for window, step in zip(windows, balance_steps(windows, 32 * 1024)):
        steps[step].append(window)
    assert all(len({window.context for window in step}) == 1 for step in steps.values())
    assert all(
        sum(window.context for window in step) <= 32 * 1024 for step in steps.values()
    )
    long_steps = [step for step in steps.values() if step[0].context == 1024]
    costs = [
        sum(piece.length**2 for window in step for piece in window.pieces)
        for step in long_steps
    ]
    assert max(costs) < 1.1 * min(costs)


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_zipf_words(rng, rng.randrange(60))) for _ in range(80)),
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "no id")]
    pieces, repartitioned_pieces = (
        pack_documents(
            documents(spark, rows, n_partitions), BYTES, 0, (16, 64), 256, 40_000
        )
        for n_partitions in (1, 3)
    )
    assert rows_of(pieces) == rows_of(repartitioned_pieces)

    actual = defaultdict(list)
    for doc_id, start, data in rows_of(pieces, "doc_id", "start", "token_ids"):
        actual[doc_id] += [
            (start + pos, token) for pos, token in enumerate(unpack_token_ids(data))
        ]
    expected = defaultdict(list)
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(BYTES, [text for _, text in rows], 0)
    ):
        expected[doc_id] += enumerate(ids)
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }

    sequences = assemble_sequences(pieces).collect()
    underfilled = [seq for seq in sequences if len(seq.token_ids) != 4 * seq.context]
    assert len(underfilled) <= len({seq.sequence_id >> 32 for seq in sequences}) < 6
    assert all(
        seq.offsets[0] == 0 and len(seq.doc_ids) == len(seq.offsets)
        for seq in sequences
    )
    assert pack_documents(documents(spark, []), BYTES, 0).count() == 0


def test_sample_is_packed_without_gaps(spark, sample_dir, sample_texts):
    ids = dict(
        zip(sample_texts, reference_token_ids(BYTES, list(sample_texts.values()), 0))
    )
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(tokens_per_sequence.values()) == 1024
    assert (
        sum(length not in (256, 512, 1024) for length in tokens_per_sequence.values())
        <= 1
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40),
    st.integers(1, 30),
    st.data(),
)
def test_elias_fano_selects_arbitrary_ranges(numbers, n_repeats, data):
    numbers = sorted(numbers * n_repeats)
    encoded = EliasFano(
        EliasFano.encode(np.array(numbers, np.uint64)) + b"what follows"
    )
    start = data.draw(st.integers(0, len(numbers)))
    stop = data.draw(st.integers(start, len(numbers)))
    assert encoded.select(start, stop).tolist() == numbers[start:stop]
    assert len(encoded) == len(numbers)


def test_elias_fano_uses_about_log2_mean_gap_plus_two_bits_per_value():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    encoded = EliasFano(EliasFano.encode(offsets))
    assert 8 * encoded.n_bytes / len(offsets) < np.log2(1000) + 2.2
    assert [encoded[pos] for pos in (0, 255, 256, 99_999)] == offsets[
        [0, 255, 256, 99_999]
    ].tolist()


def test_token_files_round_trip_edge_case_rows_in_order(strained, tmp_path):
    rows = [
        (None, "no id"),
        (-(2**63), "lowest"),
        *enumerate(EDGE_CASE_TEXTS),
        (8, EDGE_CASE_TEXTS[8]),
        (2**63 - 1, "top"),
    ]
    output_dir = str(tmp_path / "with space")
    manifest = write_token_files(
        documents(strained, rows[::-1]), output_dir, WORDS, 2, shard_tokens=100
    ).collect()
    ids = reference_token_ids(WORDS, [text for _, text in rows], 2)
    starts = [0, *accumulate(map(len, ids))]
    stored_rows = rows_of(
        read_token_files(strained, output_dir),
        "start",
        "doc_id",
        "n_tokens",
        "token_ids",
    )
    assert [(*row[:3], unpack_token_ids(row[3])) for row in stored_rows] == [
        (start, doc_id, len(tokens), tokens)
        for start, (doc_id, _), tokens in zip(starts, rows, ids)
    ]

    paths = [
        Path(output_dir, "shards", shard.name)
        for shard in sorted(manifest, key=lambda shard: shard.start)
    ]
    assert np.concatenate(
        [np.fromfile(f"{path}.ids", "<u2") for path in paths]
    ).tolist() == sum(ids, [])
    shards = [TokenShard(path.as_uri()) for path in paths]
    assert [
        doc_tokens.tolist()
        for shard in shards
        if (doc_tokens := shard.find(4)) is not None
    ] == [ids[6]]
    assert all(shard.find(1000) is None for shard in shards)
    with pytest.raises(FileExistsError):
        write_token_files(documents(strained, rows), output_dir, WORDS, 2)


def test_token_files_round_trip_empty_input(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), WORDS, 2).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_token_files_round_trip_sample(spark, sample_dir, sample_texts):
    ids = reference_token_ids(WORDS, list(sample_texts.values()), 2)
    starts = [0, *accumulate(map(len, ids))]
    expected = [
        (doc_id, start, len(tokens), crc(tokens))
        for doc_id, start, tokens in zip(sample_texts, starts, ids)
    ]
    assert rows_of(queries.stored_tokens(spark, sample_dir)) == expected
