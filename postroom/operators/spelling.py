"""Find words within edit distance 1 of each other without pairwise comparison.

A word's edit patterns are formed by replacing a character with a wildcard or inserting one. Two words are
within one insertion, deletion or substitution of each other if and only if they share a pattern. Each
pattern is stored as two hashes: of the prefix before the wildcard and of the suffix after it. Both are
running aggregates, so the cost scales with the total number of characters regardless of word length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from postroom.operators.ordered import RunningAggregate, add_running_aggregates
from postroom.operators.skew import broadcast_or_salted_join, get_task_count
from postroom.scratch import materialize


def find_closest_known_words(words: DataFrame) -> DataFrame:
    """Find the closest known word for each unknown word, given columns ``word_no``, ``word`` and ``is_known``.

    Returns ``word_no``, ``distance`` and ``match_no``, breaking ties by the lowest word number. Words that
    are more than one edit from every known word are omitted.
    """
    pattern_key = ["edits", "before", "after"]
    patterns = materialize(_build_edit_patterns(words))
    known_patterns = (
        patterns.filter("is_known")
        .groupBy(*pattern_key)
        .agg(F.min("word_no").alias("match_no"))
    )
    matches = broadcast_or_salted_join(
        patterns.filter(~col("is_known")), known_patterns, pattern_key
    )
    best_match = F.min(struct(col("edits").alias("distance"), "match_no"))
    return (
        matches.groupBy("word_no")
        .agg(best_match.alias("best"))
        .select("word_no", "best.*")
    )


def _build_edit_patterns(words: DataFrame) -> DataFrame:
    """Build each word's wildcard patterns (``edits`` = 1) and its exact-match pattern (``edits`` = 0)."""
    position, char = col("at"), col("letter")
    # Append an empty string as an end marker so that a wildcard can follow the last character.
    char_array = array_append(regexp_extract_all("word", lit("(?s)."), 0), "")
    repartitioned = words.repartition(get_task_count(words.sparkSession), "word_no")
    chars = repartitioned.withColumn("length", length("word")).select(
        "word_no", "is_known", "length", posexplode(char_array).alias("at", "letter")
    )
    hashed = chars.withColumns(
        {
            "ahead": xxhash64(position, char),
            "behind": xxhash64(col("length") - position, char),
        }
    )
    running_hashes = {
        "up_to": RunningAggregate("ahead", "xor", inclusive=True),
        "from_here": RunningAggregate("behind", "xor", backward=True, inclusive=True),
    }
    prefix_hash = col("up_to").bitwiseXOR(col("ahead"))
    inclusive_suffix_hash = col("from_here")

    def build_pattern(edits: int, suffix_hash: Column) -> Column:
        return struct(
            lit(edits).alias("edits"),
            prefix_hash.alias("before"),
            suffix_hash.alias("after"),
        )

    patterns = array(
        when(position == 0, build_pattern(0, inclusive_suffix_hash)),
        build_pattern(1, inclusive_suffix_hash),
        when(
            char != "",
            build_pattern(1, inclusive_suffix_hash.bitwiseXOR(col("behind"))),
        ),
    )
    return (
        add_running_aggregates(hashed, ["word_no"], ["at"], running_hashes)
        .select("word_no", "is_known", inline(patterns))
        .dropna()
    )
