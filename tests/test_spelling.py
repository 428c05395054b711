"""Test fuzzy word matching with a maximum edit distance of one."""

from itertools import product

from postroom.operators.spelling import find_closest_known_words
from tests.brute_force.network import edits
from tests.rows import assert_same_rows

SCHEMA = "word_no bigint, word string, is_known boolean"


def test_closest_known_words_match_brute_force_for_short_words(spark):
    spellings = [
        "".join(letters)
        for length in range(6)
        for letters in product("a\n😀", repeat=length)
    ]
    words = [
        (word_no, word, word_no % 17 == 0) for word_no, word in enumerate(spellings * 2)
    ]
    expected = []
    for word_no, word, is_known in words:
        distance, match_no = min(
            (edits(word, other), other_no) for other_no, other, known in words if known
        )
        expected += [(word_no, distance, match_no)] * (not is_known and distance < 2)
    assert_same_rows(
        find_closest_known_words(spark.createDataFrame(words, SCHEMA)), expected
    )


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 60_000
    words = [
        (1, long_word + "c", True),
        (2, long_word + "d", False),
        (3, long_word, False),
        (4, "c" + long_word, False),
    ]
    assert_same_rows(
        find_closest_known_words(spark.createDataFrame(words, SCHEMA)),
        [(2, 1, 1), (3, 1, 1)],
    )
