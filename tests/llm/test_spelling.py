"""Test spelling variant grouping against a brute-force reference. All misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import pytest

from reelmill.llm import queries
from reelmill.llm.spelling import group_spellings, extract_word_occurrences
from reelmill.llm.tables import read_table
from tests.compare import rows_of
from tests.llm.rows import EDGE_CASE_TEXTS, documents, with_clashing_columns

pytestmark = pytest.mark.side_by_side


def extract_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_variants(
    words: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = defaultdict(set)
    deletion_index = defaultdict(list)
    for word in counts:
        for pos in range(len(word)):
            deletion = word[:pos] + word[pos + 1 :]
            for other in [
                *deletion_index[pos, deletion],
                *({deletion} & counts.keys()),
            ]:
                neighbors[word].add(other)
                neighbors[other].add(word)
            deletion_index[pos, deletion].append(word)

    def find_parent(word: str) -> str | None:
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        return best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(find_parent(word)) if find_parent(word) else word

    return [
        (
            w,
            find_parent(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(find_parent(w)),
        )
        for w, n in sorted(counts.items())
    ]


def test_groups_known_spelling_variants(spark):
    counts = {
        "Colour": 24,
        "color": 12,
        "dolor": 6,
        "dolors": 3,
        "colours": 13,
        "cloour": 3,
        "rare": 9,
        "colouur": 2,
    }
    docs = documents(
        spark, [(1, " ".join(f"{word}," * n for word, n in counts.items()))]
    )
    assert rows_of(group_spellings(extract_word_occurrences(docs))) == [
        ("cloour", None, "cloour", 3, 0, None),
        ("color", "colour", "colour", 12, 2, 24),
        ("colour", None, "colour", 24, 2, None),
        ("colours", None, "colours", 13, 1, None),
        ("dolor", "color", "colour", 6, 2, 12),
        ("dolors", "dolor", "colour", 3, 1, 6),
    ]


@pytest.mark.parametrize("block_words", [10_000, 12])
def test_blocking_does_not_drop_or_duplicate_pairs(strained, block_words):
    rng = random.Random(0)
    vocabulary = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(900)}
    vocabulary |= {f"samestart{chr(0x4E00 + i)}{'🙂' * (i % 3)}" for i in range(200)}
    words = [word for word in sorted(vocabulary) for _ in range(2 ** rng.randrange(5))]
    occurrences = with_clashing_columns(
        strained.createDataFrame(zip([*words, None, ""]), "word string")
    )
    result_df = group_spellings(
        occurrences.coalesce(3), least_length=1, least_count=1, block_words=block_words
    )
    assert rows_of(result_df) == reference_variants(words, 1, 1)


def test_handles_edge_case_texts_duplicate_rows_and_long_words(spark):
    long_word = "a" * 5000
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "ÉCOLE École éCOLE a×b÷c " * 3,
        f"{long_word} {long_word}b {long_word[1:]}b {long_word}bb " * 3,
        long_word,
    ]
    docs = documents(spark, [(i % 5 or None, text) for i, text in enumerate(texts)])
    expected = reference_variants(
        word for text in texts for word in extract_words(text)
    )
    assert rows_of(group_spellings(extract_word_occurrences(docs))) == expected


def test_returns_no_rows_without_eligible_words(spark):
    for rows in ([], [(1, None), (2, "too few")]):
        assert (
            rows_of(group_spellings(extract_word_occurrences(documents(spark, rows))))
            == []
        )


def test_sample_spelling_groups_match_reference(spark, sample_dir):
    texts = rows_of(read_table(spark, sample_dir, "documents"), "text")
    expected = reference_variants(
        word for (text,) in texts for word in extract_words(text)
    )
    assert rows_of(queries.spelling_groups(spark, sample_dir)) == expected
