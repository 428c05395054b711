"""Jaccard similarity join on documents' word shingle sets, using an exact T-occurrence search.

Inverted indexes are built and searched within *blocks*, and blocking never misses a similar pair. Shingles are
hashed into buckets; two similar sets differ in few shingles, so many of their buckets are identical. A bucket's
hash is a *signature*, and sets that share a signature are assigned to the same block.

When computing connected components, sets already known to be connected are never compared, so a cluster of
near-duplicates costs about one search per member. A large block is searched in overlapping *tiles*. Members left
outside the block's main component are then queried against all of its tiles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postroom.llm.arrays import (
    HASH_MULTIPLIER,
    change_mask,
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    to_struct_array,
)
from postroom.llm.components import find_component_roots
from postroom.llm.divide_skip import InvertedIndex
from postroom.llm.frames import (
    MAX_ID,
    WorkingTables,
    skew_join,
    batched_text_udf,
    text_digest,
    unpack_row,
    pack_row,
)
from postroom.llm.words import TokenizedTexts

TILE_SHINGLES = 2**19
# Fixed overhead, in shingles, added to each set's weight. This also bounds the number of sets per tile.
SET_OVERHEAD = 2**10
_CLASS_MASK = 63
_EDGE_SCHEMA = "node bigint, lower bigint"


def _min_extra_signatures(size_class: int, threshold: Fraction) -> int:
    """Return the minimum number of signatures, beyond the first, shared by two similar sets of this size class."""
    return int(2**size_class * (1 - threshold) / threshold) // 6 + 1


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "_Similarity":
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        return cls(shingle_words, Fraction(threshold).limit_denominator())

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and hashes of each text's distinct shingles, sorted by text index."""
        words = TokenizedTexts(texts, lower=True)
        positions, hashes = words.shingles(self.shingle_words)
        for size in np.unique(
            words.counts[(words.counts > 0) & (words.counts < self.shingle_words)]
        ):
            starts, short_hashes = words.shingles(size)
            is_full_text = words.counts[words.owners[starts]] == size
            positions = np.append(positions, starts[is_full_text])
            hashes = np.append(hashes, short_hashes[is_full_text])
        order = np.argsort(positions, kind="stable")
        text_indices = words.owners[positions[order]]
        hashes = hashes[order]
        for text_hashes in np.split(
            hashes, np.flatnonzero(change_mask(text_indices))[1:]
        ):
            text_hashes.sort()
        is_distinct = change_mask(text_indices, hashes)
        return text_indices[is_distinct], hashes[is_distinct]

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute each shingle set's size and signatures, with the size class in each signature's lowest bits.

        A pair is matched in the size class of its smaller set, which is the bit length of that set's size. If the sets
        differ in d shingles, then 1 + extra of each set's d + 1 + extra largest buckets are identical, where extra
        is given by ``_min_extra_signatures``.
        """
        text_indices, shingles = self.sets(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        own_class = np.frexp(sizes)[1]
        min_class = np.frexp(-(-numerator * sizes // denominator))[1]
        class_counts = np.where(sizes > 0, own_class - min_class + 1, 0)
        set_ids = counts_to_group_ids(class_counts)
        classes = concat_ranges(min_class, class_counts)

        num_extra = np.array(
            [
                _min_extra_signatures(size_class, self.threshold)
                for size_class in range(32)
            ]
        )[classes]
        bucket_counts = (
            (2**classes - 1) * (denominator - numerator) // numerator + 1 + num_extra
        )
        max_match_sizes = np.where(
            classes == own_class[set_ids],
            sizes[set_ids] * denominator // numerator,
            2**classes - 1,
        )
        signature_counts = (
            (sizes[set_ids] + max_match_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
            + 1
            + num_extra
        )

        replicated_shingles = shingles[
            concat_ranges(counts_to_offsets(sizes)[set_ids], sizes[set_ids])
        ]
        group_ids = counts_to_group_ids(sizes[set_ids])
        bucket_offsets = counts_to_offsets(bucket_counts)
        bucket_ids = bucket_offsets[group_ids] + (
            (replicated_shingles >> np.uint64(34)).view(np.int64)
            * bucket_counts[group_ids]
            >> 30
        )
        hashes = (concat_ranges(1, bucket_counts).astype(np.uint64)) * HASH_MULTIPLIER
        np.add.at(hashes, bucket_ids, replicated_shingles)
        group_ids = counts_to_group_ids(bucket_counts)
        hashes = mix64(hashes).view(np.int64) & ~_CLASS_MASK | classes[group_ids]
        largest_first = np.lexsort(
            (hashes, -np.bincount(bucket_ids, minlength=len(hashes)), group_ids)
        )
        selected = largest_first[concat_ranges(bucket_offsets[:-1], signature_counts)]
        return to_struct_array(
            size=sizes,
            signatures=to_list_array(
                set_ids[group_ids[selected]], pa.array(hashes[selected]), len(texts)
            ),
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return enough edges to connect each query to the component (``label``) of every similar set preceding it."""
        tile, index = self._indexed(tile)
        nodes, initial_labels, in_main = (
            tile[name].to_numpy() for name in ("node", "label", "in_main")
        )
        labels = initial_labels.copy()
        for query in np.flatnonzero(tile["is_query"].to_numpy()):
            is_candidate = (labels != labels[query]) & (
                in_main | (nodes < nodes[query])
            )
            while match := next(index.similar(query, is_candidate), None):
                match_index, _ = match
                is_merged = (labels == labels[query]) | (labels == labels[match_index])
                labels[is_merged] = min(labels[query], labels[match_index])
                is_candidate[is_merged] = is_candidate[:match_index] = False
        return pa.table(
            {
                "node": initial_labels[initial_labels != labels],
                "lower": labels[initial_labels != labels],
            }
        )

    def pairs(self, tile: pa.Table) -> pa.Table:
        """Pair each query with every similar set that has a lower ``node`` id."""
        tile, index = self._indexed(tile)
        nodes = tile["node"].to_numpy()
        queries = np.flatnonzero(tile["is_query"].to_numpy())
        matches = [
            {"node": nodes[query], "lower": nodes[other], "similarity": similarity}
            for query in queries
            for other, similarity in index.similar(query, nodes < nodes[query])
        ]
        return pa.Table.from_pylist(
            matches,
            pa.schema({"node": "int64", "lower": "int64", "similarity": "double"}),
        )

    def _indexed(self, tile: pa.Table) -> tuple[pa.Table, InvertedIndex]:
        tile = tile.sort_by([("is_query", "ascending"), ("node", "ascending")])
        text_indices, shingles = self.sets(tile["text"].combine_chunks())
        return tile, InvertedIndex(
            text_indices, shingles, tile["is_indexed"].to_numpy(), self.threshold
        )


def _assign_blocks(
    tables: WorkingTables, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``node`` to ``block`` assignments such that any two similar sets share a block."""
    postings = nodes.select("node", explode("signatures").alias("signature"))
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("holders"), F.min("node").alias("leader")
    )
    shared_postings = skew_join(
        postings,
        tables.store(signature_stats.filter(col("holders") > 1)),
        ["signature"],
    )

    # Prefix filtering: each set can safely drop its most frequent signatures, such as those from boilerplate.
    by_class = shared_postings.groupBy(
        "node", col("signature").bitwiseAND(_CLASS_MASK).cast("int").alias("class")
    )
    rarest_first = by_class.agg(
        sort_array(collect_list(struct("holders", "signature", "leader"))).alias("all")
    )
    num_extra = lit(
        [_min_extra_signatures(size_class, threshold) for size_class in range(32)]
    )[col("class")]
    prefix_leaders = F.slice(
        "all.leader", 1, greatest(F.size("all") - num_extra, lit(0)).cast("int")
    )
    node_leaders = tables.store(
        rarest_first.select(
            "node", explode(array_distinct(prefix_leaders)).alias("leader")
        )
    )

    # Near-duplicates have many leaders, but those usually share one leader, so each text is shuffled to few blocks.
    blocks = tables.store(
        node_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "block")
    )
    members = skew_join(node_leaders, blocks, ["leader"], "left")
    return members.select("node", coalesce("block", "leader").alias("block")).distinct()


def _tile_count(tile_shingles: int) -> Column:
    return ceil(col("weight") / tile_shingles)


def _build_nodes_and_blocks(
    tables: WorkingTables, docs: DataFrame, similarity: _Similarity, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` per distinct text, and each ``block``'s members with their ``text`` and its tile count."""
    signature_col = batched_text_udf(
        similarity.signatures, "size bigint, signatures array<bigint>"
    )("text")
    doc_signatures = docs.select(
        col("doc_id").cast("bigint"), text_digest(), signature_col.alias("set")
    )
    nodes = doc_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), any_value("set").alias("set")
    )
    nodes = tables.store(
        nodes.select(
            "digest", "doc_id", "set.*", monotonically_increasing_id().alias("node")
        )
    )

    weights = nodes.select(
        "node", "digest", (col("size") + SET_OVERHEAD).alias("weight")
    )
    members = tables.store(
        skew_join(
            _assign_blocks(tables, nodes, similarity.threshold), weights, ["node"]
        )
    )
    blocks = members.groupBy("block").agg(
        count("*").alias("members"), F.sum("weight").alias("weight")
    )
    blocks = blocks.filter(col("members") > 1).select(
        "block", _tile_count(tile_shingles).alias("tiles")
    )
    texts = docs.select(text_digest(), "text").dropDuplicates(["digest"])
    members = skew_join(
        texts, skew_join(members, tables.store(blocks), ["block"]), ["digest"]
    )
    return nodes.drop("signatures"), tables.store(members.drop("digest"))


def _tile_id(count_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("node", lit(salt)), count_col)


def _group_queries_with_tiles(queries: DataFrame, members: DataFrame) -> GroupedData:
    """Build one group for every combination of query batch and member tile within a block."""

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    indexed = members.withColumns(
        {
            "tile": _tile_id("tiles"),
            "batch": explode_range("batches"),
            "is_query": lit(False),
        }
    )
    queries = queries.withColumns(
        {
            "tile": explode_range("tiles"),
            "batch": _tile_id("batches"),
            "is_query": lit(True),
        }
    )
    return (
        indexed.unionByName(queries)
        .withColumn("is_indexed", ~col("is_query"))
        .groupBy("block", "tile", "batch")
    )


def _group_overlapping_tiles(members: DataFrame) -> GroupedData:
    """Group members by tile. In large blocks, about one in eight joins a second tile to link the tiles' components."""
    second_tile = when(pmod(F.hash("node"), lit(8)) == 0, _tile_id("tiles", salt=1))
    tiles = members.withColumn(
        "tile",
        explode(array_distinct(array_compact(array(_tile_id("tiles"), second_tile)))),
    )
    search_columns = {
        "label": col("node"),
        "in_main": lit(False),
        "is_query": lit(True),
        "is_indexed": lit(True),
    }
    return tiles.withColumns(search_columns).groupBy("block", "tile")


def _group_unmatched_with_tiles(
    tables: WorkingTables, members: DataFrame, roots: DataFrame, tile_shingles: int
) -> GroupedData:
    """Group the members outside their block's main component, as queries, with every tile of that block."""
    labelled = skew_join(members, roots, ["node"], "left").withColumn(
        "label", coalesce("lower", "node")
    )
    labelled = tables.store(labelled.drop("lower"))
    components = labelled.groupBy("block", "label").agg(F.sum("weight").alias("weight"))
    main_components = components.groupBy("block").agg(
        F.max(struct("weight", "label"))["label"].alias("main"),
        (F.sum("weight") - F.max("weight")).alias("weight"),
    )
    main_components = main_components.filter(col("weight") > 0).select(
        "block", "main", _tile_count(tile_shingles).alias("batches")
    )
    flagged_members = skew_join(
        labelled, tables.store(main_components), ["block"]
    ).withColumn("in_main", col("label") == col("main"))
    return _group_queries_with_tiles(
        flagged_members.filter(~col("in_main")), flagged_members
    )


def _find_components(
    tables: WorkingTables, docs: DataFrame, similarity: _Similarity, tile_shingles: int
) -> DataFrame:
    """Return the ``digest``, smallest ``doc_id``, ``size`` and connected ``component`` of each distinct text."""

    def find_edges(tiles: GroupedData) -> DataFrame:
        return tables.store(
            tiles.applyInArrow(lambda tile: similarity.links(tile), _EDGE_SCHEMA)
        )

    nodes, members = _build_nodes_and_blocks(tables, docs, similarity, tile_shingles)
    roots = find_component_roots(tables, find_edges(_group_overlapping_tiles(members)))
    if not (large_block_members := members.filter(col("tiles") > 1)).isEmpty():
        roots = find_component_roots(
            tables,
            find_edges(
                _group_unmatched_with_tiles(
                    tables, large_block_members, roots, tile_shingles
                )
            ).union(roots),
        )
    component = coalesce("lower", "node").alias("component")
    return tables.store(
        skew_join(nodes, roots, ["node"], "left").select(
            "digest", "doc_id", "size", component
        )
    )


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("id")


def _select_representatives(components: DataFrame) -> DataFrame:
    """Select the document with the smallest id in each ``component``, as the ``first`` struct."""
    return components.groupBy("component").agg(
        F.min(struct(_non_null_doc_id(), "digest", "doc_id")).alias("first")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return all edges of ``similarity_components`` as ``doc_id``, a smaller ``other_id`` and their ``similarity``.

    Each distinct text is represented by its smallest id, and its exact duplicates are paired with that id only.
    Every pair of distinct, similar texts produces a row, so output is quadratic in the size of a near-duplicate
    cluster; use ``similarity_components`` if only the clusters are needed. Rows with a null id or no words are
    excluded, and duplicate rows count once.
    """
    docs = docs.select("doc_id", "text").dropna()
    similarity = _Similarity.of(shingle_words, threshold)
    with WorkingTables(docs.sparkSession) as tables:
        nodes, members = _build_nodes_and_blocks(
            tables, docs, similarity, tile_shingles
        )
        members = members.withColumn("batches", col("tiles"))
        tiles = _group_queries_with_tiles(members, members)
        pairs = tiles.applyInArrow(
            lambda tile: similarity.pairs(tile), f"{_EDGE_SCHEMA}, similarity double"
        ).distinct()
        for join_key, id_col in [("node", "a"), ("lower", "b")]:
            pairs = skew_join(
                pairs, nodes.select("node", "doc_id").toDF(join_key, id_col), [join_key]
            )

        representatives = nodes.filter(col("size") > 0).select(
            "digest", col("doc_id").alias("b")
        )
        exact_duplicates = skew_join(
            docs.select(text_digest(), col("doc_id").alias("a")),
            representatives,
            ["digest"],
        )
        exact_duplicates = (
            exact_duplicates.filter(col("a") != col("b"))
            .select("a", "b", lit(1.0))
            .distinct()
        )
        ordered_ids = greatest("a", "b").alias("doc_id"), least("a", "b").alias(
            "other_id"
        )
        return tables.keep(
            pairs.select("a", "b", "similarity")
            .union(exact_duplicates)
            .select(*ordered_ids, "similarity")
        )


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds the 64-bit hashes of its
    shingles; a document with fewer than ``shingle_words`` words forms a single shingle. Two documents are linked
    if the Jaccard similarity of their sets is at least ``threshold``.

    A null or blank text has an empty set and matches nothing. Duplicate rows are linked like any exact duplicates.
    Edges connect texts, so two different texts are not connected by sharing an id. A null id is used as the
    ``component_id`` only if the component has no other id. Empty input returns no rows.
    """
    with WorkingTables(docs.sparkSession) as tables:
        components = _find_components(
            tables, docs, _Similarity.of(shingle_words, threshold), tile_shingles
        )
        component_lookup = skew_join(
            components, tables.store(_select_representatives(components)), ["component"]
        )
        component_lookup = tables.keep(
            component_lookup.select("digest", "size", "first")
        )
    joined_df = skew_join(
        docs.select(pack_row(), text_digest()), component_lookup, ["digest"]
    )
    component = when(col("size") > 0, col("first.doc_id")).otherwise(col("row.doc_id"))
    return unpack_row(joined_df, n_shingles=col("size"), component_id=component)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each of the ``similarity_components``.

    Duplicate rows are reduced to one. Documents without words match nothing, so each of their ids is kept.
    """
    with WorkingTables(docs.sparkSession) as tables:
        representatives = _select_representatives(
            _find_components(
                tables, docs, _Similarity.of(shingle_words, threshold), TILE_SHINGLES
            )
        )
        representatives = tables.keep(
            representatives.select(
                "first.id", "first.digest", lit(True).alias("is_first")
            )
        )
    # No key skew: ids spread copies of a text across tasks, and duplicate rows are combined before the shuffle.
    join_keys = ["id", "digest"]
    joined_df = skew_join(
        docs.select(pack_row(), _non_null_doc_id(), text_digest()).dropDuplicates(
            join_keys
        ),
        representatives,
        join_keys,
        "left",
    )
    has_words = coalesce("row.text", lit("")).rlike(r"\S")
    return joined_df.filter(isnotnull("is_first") | ~has_words).select("row.*")
