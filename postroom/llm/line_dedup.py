"""Deduplicate repeated runs of lines using a suffix array built with DataFrame operations.

Each line is assigned an id, and the suffixes of each document's id sequence are ranked by prefix doubling:
the ranks of consecutive blocks of one width form the sort key for the next width. Suffixes that share a
rank form an LCP interval of the suffix array; a suffix with a unique rank is fully sorted and is pruned.

LCP intervals are nested. Working down from the largest width, each suffix is assigned to the deepest interval
that also contains an earlier suffix. That depth is the length of its longest previously seen prefix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from postroom.llm.arrays import SPANS_TYPE
from postroom.llm.frames import (
    DOCUMENT_KEY,
    WorkingTables,
    document_key,
    skew_join,
    unpack_row,
)
from postroom.llm.stretches import with_spans

# Each sort quadruples the prefix width, which takes half as many sorts as doubling.
RANK_COLUMNS = ["rank_0", "rank_1", "rank_2", "rank_3"]
WHITE_SPACE = " \t\r\v\f"


def _number_lines(docs: DataFrame) -> DataFrame:
    """Return non-blank lines with a ``place`` that increases globally and is consecutive within each document.

    Each document ends with a sentinel row with a null ``digest``, so runs cannot cross document boundaries.
    ``through`` is the cumulative character count within the document, including the current line.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.cast("bigint").alias("line"),
            unhex(md5(line)).alias("digest"),
            length(line).alias("chars"),
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    lines = F.filter(
        transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )
    lines_with_sentinel = array_append(
        lines, build_line_struct(lit(None).cast("string"), lit(2**31))
    )
    deduped_df = docs.select(
        *document_key(), lines_with_sentinel.alias("lines")
    ).dropDuplicates(DOCUMENT_KEY)
    sorted_df = (
        deduped_df.repartitionByRange(*DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, inline("lines"))
        .sortWithinPartitions(*DOCUMENT_KEY, "line")
    )
    cumulative_df = sorted_df.withColumn(
        "through",
        F.sum("chars").over(Window.partitionBy(*DOCUMENT_KEY).orderBy("line")),
    )
    return cumulative_df.withColumn("place", monotonically_increasing_id())


def _rank_suffixes(tables: WorkingTables, lines_df: DataFrame) -> dict[int, DataFrame]:
    """Map each width to the ``place`` and ``RANK_COLUMNS`` of suffixes with a repeated prefix of that many lines.

    The columns hold the ranks of the prefix and the next three blocks of the same width; unique blocks get null.
    """
    levels, width, suffixes_df, keys = (
        {},
        1,
        lines_df.select("place", "digest").dropna(),
        ["digest"],
    )
    while True:
        intervals_df = (
            suffixes_df.groupBy(*keys).count().filter(col("count") > 1).orderBy(*keys)
        )
        intervals_df = tables.store(
            intervals_df.select(*keys, monotonically_increasing_id().alias("rank"))
        )
        if levels and intervals_df.isEmpty():
            return levels
        suffix_starts = array(
            *(col("place") - i * width for i in range(len(RANK_COLUMNS)))
        )
        shifted_df = skew_join(suffixes_df, intervals_df, keys).select(
            "rank", posexplode(suffix_starts).alias("nth", "place")
        )
        rank_exprs = (
            F.max(when(col("nth") == i, col("rank"))).alias(name)
            for i, name in enumerate(RANK_COLUMNS)
        )
        levels[width] = tables.store(
            shifted_df.groupBy("place").agg(*rank_exprs).dropna(subset=RANK_COLUMNS[:1])
        )
        tables.release(intervals_df)
        width, suffixes_df, keys = (
            width * len(RANK_COLUMNS),
            levels[width].dropna(),
            RANK_COLUMNS,
        )


def _extend_matches(
    tables: WorkingTables, matches_df: DataFrame, level_df: DataFrame, width: int
) -> DataFrame:
    """Extend each match in blocks of ``width`` lines for as long as an earlier suffix still matches.

    The ``length`` lines starting at ``place`` first occur at ``source``. A longer run first occurs either there
    or at a position with the same match, so only those suffixes of the interval are compared.
    """
    interval_keys = ["source", "length"]
    sources_df = (
        matches_df.filter(col("length") > 0)
        .select(col("source").alias("place"), *interval_keys)
        .distinct()
    )
    members_df = matches_df.unionByName(sources_df).withColumn(
        "next", col("place") + col("length")
    )
    rank_prefixes = array(
        *(array(*RANK_COLUMNS[:count]) for count in range(1, len(RANK_COLUMNS)))
    )
    repeated_prefixes = F.filter(rank_prefixes, lambda ranks: forall(ranks, isnotnull))
    candidates_df = skew_join(
        members_df, level_df.withColumnRenamed("place", "next"), ["next"]
    )
    candidates_df = tables.store(
        candidates_df.select(
            "place", *interval_keys, explode(repeated_prefixes).alias("ranks")
        )
    )

    first_seen_df = candidates_df.groupBy(*interval_keys, "ranks").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    first_seen_df = tables.store(first_seen_df.filter(col("size") > 1))
    extended_df = skew_join(
        candidates_df, first_seen_df, [*interval_keys, "ranks"]
    ).filter(col("first") < col("place"))
    extended_df = extended_df.select(
        "place", "first", col("length") + width * size("ranks")
    )
    # A run cannot first occur earlier than its own prefix, so both maxima come from the same match.
    return (
        matches_df.union(extended_df)
        .groupBy("place")
        .agg(*(F.max(name).alias(name) for name in interval_keys))
    )


def _find_repeated_runs(tables: WorkingTables, docs: DataFrame) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``start``, ``end``, ``length`` and ``chars`` for each maximal previously seen run."""
    lines_df = tables.store(_number_lines(docs))
    levels = _rank_suffixes(tables, lines_df)
    matches_df = levels[1].select(
        "place", lit(-1).alias("source"), lit(0).alias("length")
    )
    for width in sorted(levels, reverse=True):
        matches_df = tables.store(
            _extend_matches(tables, matches_df, levels[width], width)
        )

    matches_by_end = matches_df.filter(col("length") > 0).groupBy(
        (col("place") + col("length") - 1).alias("last")
    )
    runs_df = matches_by_end.agg(
        F.min("place").alias("place"), F.max("length").alias("length")
    )
    char_offset = col("through") - col("chars")
    starts_df = lines_df.select(
        "place", *DOCUMENT_KEY, col("line").alias("start"), char_offset.alias("before")
    )
    ends_df = lines_df.select("place", col("line") + 1, "through").toDF(
        "last", "end", "through"
    )
    spans_df = skew_join(starts_df, skew_join(ends_df, runs_df, ["last"]), ["place"])
    return spans_df.select(
        *DOCUMENT_KEY,
        "start",
        "end",
        "length",
        (col("through") - col("before")).alias("chars")
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span. Span starts and ends must both be in ascending order."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], size(lines)),
        lambda start, end: F.slice(
            lines, (start + 1).cast("int"), greatest(end - start, lit(0)).cast("int")
        ),
    )
    return flatten(gaps)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Deduplicate runs of lines in ``text``, adding ``n_lines``, ``n_removed``, ``removed`` and ``kept``.

    Text is split on line feeds, and lines are trimmed before comparison; blank lines are ignored. A run of any
    length is removed if it also starts earlier, either in a document with a smaller ``doc_id`` or in the same
    document. To preserve short runs, such as a lone closing bracket, increase ``min_lines`` or ``min_chars``.
    ``removed`` lists the maximal removed runs as end-exclusive line ranges, which may overlap. ``kept`` is the
    text without those runs and the blank lines inside them.

    Null text has zero lines and stays null. Null ids sort last, and different texts with the same id are ordered
    by hash. Rows with the same id and text are treated as one document and all receive the same result. Empty
    input returns no rows.
    """
    with WorkingTables(docs.sparkSession) as tables:
        runs_df = _find_repeated_runs(tables, docs).filter(
            (col("length") >= min_lines) & (col("chars") >= min_chars)
        )
        result_df = with_spans(tables, docs, runs_df)
    spans = coalesce(sort_array("spans"), array().cast(SPANS_TYPE))
    result_df = result_df.select(
        "row", split("row.text", "\n").alias("lines"), spans.alias("spans")
    )
    result_df = result_df.withColumn(
        "left", _lines_outside_spans(col("lines"), col("spans"))
    )
    return unpack_row(
        result_df,
        n_lines=coalesce(array_size("lines"), lit(0)).cast("bigint"),
        n_removed=coalesce(array_size("lines") - array_size("left"), lit(0)).cast(
            "bigint"
        ),
        removed=col("spans"),
        kept=array_join("left", "\n"),
    )
