"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foldwright.llm import spelling
from tests.support import create_local_df, read_latest_table


def reference_spelling_groups(words, min_length, min_count, ratio):
    """Group spelling variants by brute force, trying every single-character edit of each word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbors = {}
    for word in counts:
        splits = [
            (word[:position], word[position + skip :])
            for position in range(len(word) + 1)
            for skip in (0, 1)
        ]
        neighbors[word] = (
            counts.keys()
            & {
                prefix + letter + suffix
                for prefix, suffix in splits
                for letter in letters
            }
        ) - {word}
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


@pytest.fixture
def finely_split(spark):
    """Return a session that splits even small tables into many range partitions, each with many Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


def random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("aab￿🙂", k=rng.randrange(7))) for _ in range(count)]


def test_words_share_a_trie_node_iff_they_share_its_prefix(finely_split):
    words = {
        *random_words(1, 400),
        *(f"a long common stem {word}" for word in random_words(2, 900)),
    } - {""}
    words_df = create_local_df(finely_split, [(word,) for word in words], "word string")
    paths = dict(spelling.number_trie_nodes(words_df, F.col("word"), "nodes").collect())
    prefix_nodes = {
        (word[:depth], node)
        for word, nodes in paths.items()
        for depth, node in enumerate(nodes)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    assert all(
        len(paths[word]) > len(word) or prefix_counts[word[: len(paths[word])]] == 1
        for word in words
    )


@pytest.mark.parametrize("min_length, min_count, ratio", [(1, 1, 1.5), (3, 2, 4)])
def test_spelling_groups_and_counts_match_brute_force(
    finely_split, min_length, min_count, ratio
):
    words = [
        *random_words(3, 9_000),
        *["abab"] * 4_000,
        *["ab" * 600] * 8,
        *["ab" * 300 + "b" + "ab" * 300] * 2,
    ]
    rows = [(word, "old", "old") for word in [*words, None, None]]
    words_df = create_local_df(finely_split, rows, "word string, n string, root string")
    expected = reference_spelling_groups(words, min_length, min_count, ratio)
    assert (
        sorted(
            spelling.group_spellings(words_df, min_length, min_count, ratio).collect()
        )
        == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_tokenization_splits_on_non_letters_and_lowercases_only_ascii(
    spark, corpus, odd_texts, out
):
    duplicate_doc = (
        50,
        "Necessary, NECESSARY; necessary-necessary1necessary " * 2
        + "neccessary Éléphant éléphant",
    )
    result_df = spelling.find_spelling_variants(
        spark,
        corpus([*enumerate(odd_texts), duplicate_doc, duplicate_doc, (None,)]),
        out,
    )
    assert sorted(result_df.collect()) == [
        ("endoftext", None, "endoftext", 3, 0, None),
        ("neccessary", "necessary", "necessary", 2, 1, 20),
        ("necessary", None, "necessary", 20, 1, None),
        ("Éléphant", None, "Éléphant", 2, 1, None),
        ("éléphant", None, "éléphant", 2, 1, None),
    ]
    assert read_latest_table(spark, out, "spellings").count() == 5


def test_empty_table_has_no_spelling_variants(spark, corpus):
    assert spelling.find_spelling_variants(spark, corpus([])).collect() == []
