"""Redact personal data and the terms that reveal it (Sánchez and Batet, "C-sanitized").

The protected entities are identifiers detected by pattern matching. An entity c has information content
IC(c) = -log p(c), of which a term t reveals PMI(c; t) = log p(c | t) / p(c), where p is a fraction of all
documents. The *disclosure* of t is the maximum PMI(c; t) / IC(c): 0 if it reveals nothing, and 1 if it reveals as
much as the identifier itself. Terms with high disclosure are generalised, and fully disclosing terms are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    lit,
    log,
    make_valid_utf8,
    struct,
    try_divide,
    when,
)
from xxhash import xxh64_intdigest

from postroom.llm.arrays import (
    HASH_MULTIPLIER,
    change_mask,
    to_list_array,
    to_struct_array,
)
from postroom.llm.frames import (
    DOCUMENT_KEY,
    WorkingTables,
    document_key,
    skew_join,
    map_texts,
    batched_text_udf,
    unpack_row,
    pack_row,
)
from postroom.llm.identifiers import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    normalise_identifier,
    find_identifiers,
)
from postroom.llm.words import ALPHANUMERIC, TokenizedTexts

GENERALISED, REMOVED = "generalised", "removed"
BROADCAST_TERMS = 2**21
COUNTING_CHUNK_BYTES = 2**22

# A term's treatment is either the index in KINDS of the identifier kind it reveals, or this sentinel for removal.
_REMOVE = len(KINDS)
_ENTITY_KEY = ["kind", "entity"]
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, sanitised string"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class SanitisationPolicy:
    """Co-occurrence and disclosure thresholds for generalising and removing terms.

    Co-occurrence anywhere in a document counts if at least ``min_contexts`` distinct texts contain both the term
    and the entity. With fewer texts, however often they are duplicated, the term could be a rare word that appears
    by chance, so it only counts if it is within ``context_words`` of the entity in every document containing it.
    """

    context_words: int = 10
    min_contexts: int = 3
    generalise_from: float = 0.9
    remove_from: float = 0.99


class _Terms(TokenizedTexts):
    """Texts tokenized into runs of letters, digits and non-ASCII characters, with A to Z lowercased."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, ALPHANUMERIC, lower=True)

    def code_points(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets, in code points, of the terms in one text."""
        text_start = self.offsets[row]
        term_slice = slice(self.bounds[row], self.bounds[row + 1])
        continuation_offsets = np.flatnonzero(
            self.data[text_start : self.offsets[row + 1]] >> 6 == 0b10
        )
        return tuple(
            offsets - continuation_offsets.searchsorted(offsets)
            for offsets in (
                self.starts[term_slice] - text_start,
                self.ends[term_slice] - text_start,
            )
        )

    def distinct(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct term in each text."""
        return np.flatnonzero(
            ~pd.Index(
                self.hashes + self.owners.astype(np.uint64) * HASH_MULTIPLIER
            ).duplicated()
        )


def _iter_texts_with_identifiers(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Span]]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        if spans := find_identifiers(text := texts[row].as_py()):
            yield row, text, spans


def _extract_co_occurrences(batch: pa.RecordBatch, context_words: int) -> dict:
    """Return the distinct (entity, nearby term) pairs of each document with identifiers, with its hash as ``context``.

    Rows with term 0 list its distinct entities. Rows with entity 0 list its distinct terms outside identifiers.
    """
    terms, records = _Terms(batch["text"]), []
    for row, text, spans in _iter_texts_with_identifiers(batch["text"]):
        starts, ends = terms.code_points(row)
        hashes, pairs = (
            terms.hashes[terms.bounds[row] : terms.bounds[row + 1]].copy(),
            set(),
        )
        identifier_ranges = [
            (ends.searchsorted(span.start, "right"), starts.searchsorted(span.end))
            for span in spans
        ]
        for start, end in identifier_ranges:
            hashes[start:end] = 0
        for span, (start, end) in zip(spans, identifier_ranges):
            entity = xxh64_intdigest(
                normalise_identifier(span.kind, text[span.start : span.end]).encode()
            )
            nearby_terms = hashes[max(start - context_words, 0) : end + context_words]
            pairs |= {
                (KINDS.index(span.kind), entity, term)
                for term in [0, *nearby_terms.tolist()]
            }
        pairs |= {(0, 0, term) for term in np.unique(hashes).tolist() if term}
        text_hash = xxh64_intdigest(text.encode())
        records += [(*pair, text_hash) for pair in pairs]
    columns = np.array(records, np.uint64).reshape(-1, 4).view(np.int64).T
    return dict(zip(["kind", "entity", "term", "context"], columns))


def _document_frequencies(batch: pa.RecordBatch) -> dict:
    terms = _Terms(batch["text"])
    hashes, counts = np.unique(terms.hashes[terms.distinct()], return_counts=True)
    return {"term": hashes.view(np.int64), "documents": counts}


def _find_frequent_pairs(
    tables: WorkingTables,
    co_occurrences: DataFrame,
    entities: DataFrame,
    min_contexts: int,
) -> DataFrame:
    """Return (entity, term) pairs in at least ``min_contexts`` distinct texts, with their document count as ``together``.

    Entities in fewer texts cannot form such a pair, so they are filtered out before the join with terms.
    """
    is_frequent = col("contexts") >= min_contexts
    mentions = (
        co_occurrences.filter(col("term") == 0)
        .groupBy(*_ENTITY_KEY, "context")
        .agg(count("*").alias("copies"))
    )
    mentions = tables.store(
        skew_join(mentions, entities.filter(is_frequent), _ENTITY_KEY, "left_semi")
    )
    context_terms = (
        co_occurrences.filter(col("entity") == 0).select("context", "term").distinct()
    )
    aggregations = F.sum("copies").alias("together"), count("*").alias("contexts")
    return (
        skew_join(context_terms, mentions, ["context"])
        .groupBy(*_ENTITY_KEY, "term")
        .agg(*aggregations)
        .filter(is_frequent)
    )


def find_revealing_terms(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the ``term`` hash, ``disclosure`` and ``treatment`` of each term that meets the policy's threshold."""
    with WorkingTables(texts.sparkSession) as tables:
        schema = "kind int, entity bigint, term bigint, context bigint"
        co_occurrences = tables.store(
            map_texts(
                texts,
                lambda batch: _extract_co_occurrences(batch, policy.context_words),
                schema,
            )
        )
        aggregations = count("*").alias("with_entity"), count_distinct("context").alias(
            "contexts"
        )
        entities = tables.store(
            co_occurrences.filter(col("term") == 0)
            .groupBy(*_ENTITY_KEY)
            .agg(*aggregations)
        )
        term_counts = map_texts(
            texts,
            _document_frequencies,
            "term bigint, documents int",
            COUNTING_CHUNK_BYTES,
        )
        term_counts = term_counts.groupBy("term").agg(
            F.sum("documents").alias("with_term")
        )
        term_counts = tables.store(term_counts.filter(col("with_term") > 1))

        nearby_pairs = co_occurrences.filter((col("entity") != 0) & (col("term") != 0))
        nearby_pairs = nearby_pairs.groupBy(*_ENTITY_KEY, "term").agg(
            count("*").alias("together")
        )
        frequent_pairs = _find_frequent_pairs(
            tables, co_occurrences, entities, policy.min_contexts
        )
        pairs = frequent_pairs.unionByName(nearby_pairs, allowMissingColumns=True)
        pair_stats = skew_join(pairs, term_counts, ["term"], "left").fillna(
            {"with_term": 1}
        )
        is_supported = isnotnull("contexts") | (col("together") == col("with_term"))
        pair_stats = skew_join(
            pair_stats.filter(is_supported), entities.drop("contexts"), _ENTITY_KEY
        )
        information_content = log(texts.count() / col("with_entity"))
        pmi = log(col("together") / col("with_term")) + information_content
        max_disclosure = F.max(
            struct(try_divide(pmi, information_content).alias("disclosure"), "kind")
        )
        scored_terms = (
            pair_stats.groupBy("term")
            .agg(max_disclosure.alias("worst"))
            .select("term", "worst.*")
        )
        treatment = when(col("disclosure") >= policy.remove_from, _REMOVE).otherwise(
            col("kind")
        )
        revealing_terms = scored_terms.filter(
            col("disclosure") >= policy.generalise_from
        )
        return tables.keep(
            revealing_terms.select("term", "disclosure", treatment.alias("treatment"))
        )


def _apply_replacements(text: str, replacements: list[tuple[Span, str]]) -> str:
    parts, cursor = [], 0
    for span, replacement in replacements:
        parts += [text[cursor : span.start], replacement] if span.end > cursor else []
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _sanitise(texts: pa.Array, treatments: pd.Series) -> pa.StructArray:
    terms = _Terms(texts)
    sanitised_texts = texts.to_pylist()
    treatment_indices = treatments.index.get_indexer(terms.hashes.view(np.int64))
    identifiers_by_row = {
        row: spans for row, _, spans in _iter_texts_with_identifiers(texts)
    }
    row_indices, all_spans = [], []
    for row in sorted(
        {*identifiers_by_row, *terms.owners[treatment_indices >= 0].tolist()}
    ):
        replacements = [
            (span, f"[{span.kind}]") for span in identifiers_by_row.get(row, [])
        ]
        starts, ends = terms.code_points(row)
        matches = treatment_indices[terms.bounds[row] : terms.bounds[row + 1]]
        for span, _ in replacements:
            matches[
                starts.searchsorted(span.start) : ends.searchsorted(span.end, "right")
            ] = -1
        for start, end, treatment in zip(
            starts[matches >= 0],
            ends[matches >= 0],
            treatments.to_numpy()[matches[matches >= 0]],
        ):
            kind, placeholder = (
                (REMOVED, "")
                if treatment == _REMOVE
                else (GENERALISED, f"[{KINDS[treatment]} context]")
            )
            replacements.append((Span(kind, start, end), placeholder))
        replacements.sort(key=lambda replacement: replacement[0].start)
        sanitised_texts[row] = _apply_replacements(sanitised_texts[row], replacements)
        row_indices += [row] * len(replacements)
        all_spans += [span for span, _ in replacements]
    spans = to_list_array(
        np.array(row_indices, np.int64), pa.array(all_spans, _SPAN_TYPE), len(texts)
    )
    return to_struct_array(
        spans=spans, sanitised=pa.array(sanitised_texts, pa.string())
    )


def _sanitise_with_document_terms(
    texts: pa.Array, own_terms: pa.ListArray
) -> pa.StructArray:
    terms, treatments = (
        field.to_numpy() for field in own_terms.flatten().sort(by="term").flatten()
    )
    return _sanitise(texts, pd.Series(treatments, terms)[change_mask(terms)])


def _extract_document_terms(batch: pa.RecordBatch) -> dict:
    terms = _Terms(batch["text"])
    distinct_indices = terms.distinct()
    return {
        "term": terms.hashes[distinct_indices].view(np.int64),
        **{
            key: batch[key].take(terms.owners[distinct_indices]) for key in DOCUMENT_KEY
        },
    }


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    broadcast_terms: int = BROADCAST_TERMS,
) -> DataFrame:
    """Add the ``spans`` of personal data in each ``text``, and the redacted text as ``sanitised``.

    Spans use code point offsets and are sorted by start. Their kind is one of ``identifiers.KINDS``, or
    ``GENERALISED`` or ``REMOVED`` for a revealing term, which is redacted throughout the corpus. Null text is
    treated as empty. Duplicate rows each count as a document and get the same result, ids may be null, and empty
    input returns no rows. Revealing terms are broadcast if there are at most ``broadcast_terms``, and joined otherwise.
    """
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    revealing_terms = find_revealing_terms(docs.select(text), policy).drop("disclosure")
    df = docs.select(pack_row(), *document_key(), text)
    if revealing_terms.count() <= broadcast_terms:
        terms, treatments = (
            column.to_numpy() for column in revealing_terms.toArrow().columns
        )
        broadcast_treatments = docs.sparkSession.sparkContext.broadcast(
            pd.Series(treatments, terms)
        )
        result = batched_text_udf(
            lambda texts: _sanitise(texts, broadcast_treatments.value), _RESULT_SCHEMA
        )("text")
    else:
        document_terms = map_texts(
            df.drop("row"),
            _extract_document_terms,
            "id bigint, tie bigint, term bigint",
        )
        treatments_by_doc = (
            skew_join(document_terms, revealing_terms, ["term"])
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_set(struct(*revealing_terms.columns)).alias("own"))
        )
        df = skew_join(
            df,
            WorkingTables(docs.sparkSession).keep(treatments_by_doc),
            DOCUMENT_KEY,
            "left",
        )
        result = batched_text_udf(_sanitise_with_document_terms, _RESULT_SCHEMA)(
            "text", "own"
        )
    df = df.select("row", result.alias("result"))
    return unpack_row(df, spans=col("result.spans"), sanitised=col("result.sanitised"))
