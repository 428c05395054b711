"""SentencePiece encoding and decoding using shortest-path search over a weighted finite-state transducer.

The transducer is a cascade. The *normaliser* applies the model's character map, if any, and marks spaces.
The *lexicon* is a trie whose arcs emit a piece, or fall back to bytes for an out-of-vocabulary character.
For a unigram model, an arc's weight is the negated score of its piece.

BPE scores are merge priorities, so minimising their sum does not reproduce BPE output. However, a sequence
is the BPE encoding if and only if every adjacent pair is the BPE encoding of its own text (Berglund and van
der Merwe, "Formalizing BPE tokenization"). A third automaton therefore tracks the previous piece and assigns
infinite weight to any piece that cannot follow it under the merge rules.

The automata are composed lazily with each input, and weights are in the tropical semiring: summed along a
path, with the minimum taken where paths converge. All paths converge at boundaries that no piece spans, such
as between words in most models. The search is vectorised across the *segments* between those boundaries, and
each distinct word is encoded only once per batch.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

from postroom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    chunk_slices,
    to_struct_array,
)
from postroom.llm.character_map import map_characters
from postroom.llm.frames import add_fields, batched_text_udf, broadcast_model
from postroom.llm.piece_model import SPACE_MARK, PieceType, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"
UNKNOWN_SURFACE = " ⁇ "
ENCODING_CHUNK_BYTES = 2**21
TOKENS_PER_BATCH = 2**20
# One vectorised step costs about as much as this many scalar steps.
FEW_SEGMENTS = 32
# A prime number of cache slots, each storing a piece pair and whether the second may follow the first.
PAIR_CACHE_SIZE = 1_048_573

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def _merge_history(
    text: str, priorities: dict[str, float]
) -> list[tuple[str, str, float]]:
    """Run BPE on ``text`` in isolation and return each step's first symbol, last symbol and next merge priority."""
    symbols, history = list(text), []
    while True:
        pairs = (
            (priorities.get(left + right, inf), pos)
            for pos, (left, right) in enumerate(zip(symbols, symbols[1:]))
        )
        priority, pos = min(pairs, default=(inf, 0))
        history.append((symbols[0], symbols[-1], priority))
        if priority == inf:
            return history
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


@dataclass(frozen=True)
class Transducer:
    """A compiled SentencePiece model.

    ``steps`` indexes the trie's edges by state and code point; the edge at index i leads to state i + 1. The
    pieces along the path to a state are stored in ``arcs``, starting at that state's offset in ``arc_bounds``.
    ``fallback`` is an extra piece id that matches any character without a piece of its own.
    """

    adds_space: bool
    squeezes_spaces: bool
    character_map: bytes
    splits_words: bool
    steps: pd.Index
    arcs: np.ndarray
    arc_bounds: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    fallback: int
    byte_ids: np.ndarray
    unknown_id: int
    priorities: dict[str, float]
    histories: dict[int, list[tuple[str, str, float]]]
    known_pairs: np.ndarray
    surfaces: pa.Array
    led_by_space: np.ndarray

    @classmethod
    def compile(cls, model: PieceModel) -> "Transducer":
        vocab = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        costs = [-piece.score for piece in model.pieces]
        fallback = len(model.pieces)
        priorities = {
            text: costs[piece_id] for text, piece_id in vocab.items() if model.is_bpe
        }
        histories = {
            vocab[text]: _merge_history(text, priorities) for text in priorities
        }
        # BPE can only emit a piece if merging the piece's own text produces it.
        reachable = {
            text: piece_id
            for text, piece_id in vocab.items()
            if not histories or histories[piece_id][-1][0] == text
        }

        prefixes = sorted(
            {text[:end] for text in reachable for end in range(1, len(text) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(["", *prefixes])}
        arcs = [[fallback]]
        for prefix in prefixes:
            multi_char_ids = [
                reachable[prefix[:end]]
                for end in range(2, len(prefix) + 1)
                if prefix[:end] in reachable
            ]
            arcs.append([reachable.get(prefix[0], fallback), *multi_char_ids])

        byte_ids = {
            int(piece.text[1:-1], 16): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        unknown_id = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        surfaces = {piece_id: text.encode() for text, piece_id in vocab.items()} | {
            unknown_id: UNKNOWN_SURFACE.encode()
        }
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        return cls(
            adds_space=model.adds_space,
            squeezes_spaces=model.squeezes_spaces,
            character_map=model.character_map,
            splits_words=" " in reachable
            and not any(" " in text.lstrip(" ") for text in reachable),
            steps=pd.Index(
                [states[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in prefixes]
            ),
            arcs=np.array([piece for pieces in arcs for piece in pieces]),
            arc_bounds=counts_to_offsets([len(pieces) for pieces in arcs]),
            sizes=np.array([len(piece.text) for piece in model.pieces] + [1]),
            weights=(
                np.ones(fallback + 1)
                if model.is_bpe
                else np.array([*costs, max(costs) + 10])
            ),
            fallback=fallback,
            byte_ids=np.array([byte_ids[byte] for byte in sorted(byte_ids)]),
            unknown_id=unknown_id,
            priorities=priorities,
            histories=histories,
            known_pairs=np.full(PAIR_CACHE_SIZE, -1),
            surfaces=pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(fallback)]
            ),
            led_by_space=np.array(
                [
                    piece.kind == PieceType.NORMAL and piece.text[0] == " "
                    for piece in model.pieces
                ]
            ),
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Transducer":
        """Load and compile a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls.compile(PieceModel.parse(file.read()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(self._normalise(texts))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self.splits_words
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(offsets)), ids.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode token ids by running the lexicon and normaliser in reverse, where both are deterministic."""
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        texts = []
        for batch in chunk_slices(counts, TOKENS_PER_BATCH):
            ids = token_ids[batch].flatten().fill_null(-1).to_numpy()
            bounds = counts_to_offsets(counts[batch])
            ids = np.where(
                (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
            )
            data, offsets = flatten_bytes(self.surfaces.take(ids))
            first_nonempty = np.searchsorted(offsets, offsets[bounds[:-1]], "right") - 1
            strip_mask = np.append(self.led_by_space[ids], False)[first_nonempty] & (
                self.adds_space | self.squeezes_spaces
            )
            for raw, strip_space in zip(
                to_binary_array(data, offsets[bounds]).to_pylist(), strip_mask.tolist()
            ):
                try:
                    texts.append(raw[strip_space:].decode())
                except UnicodeDecodeError:
                    texts.append(
                        raw[strip_space:]
                        .decode(errors="surrogateescape")
                        .translate(_INVALID_BYTE_REPLACEMENTS)
                    )
        return pa.array(texts, pa.string())

    def _normalise(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        if self.character_map:
            texts = map_characters(texts, self.character_map)
        if self.squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
            is_empty = pc.equal(texts, "")
        if self.adds_space:
            texts = pc.if_else(is_empty, texts, pc.utf8_replace_slice(texts, 0, 0, " "))
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        char_starts = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        bounds = char_starts.searchsorted(offsets)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        last_chars, pieces = self._shortest_paths(self._walk_trie(code_points, bounds))

        is_fallback = pieces == self.fallback
        if len(self.byte_ids):
            counts = np.where(is_fallback, np.diff(char_starts)[last_chars], 1)
            fallback_ids = self.byte_ids[
                data[
                    concat_ranges(
                        char_starts[last_chars[is_fallback]], counts[is_fallback]
                    )
                ]
            ]
        else:
            # Collapse consecutive unknown characters into a single token.
            counts = ~(is_fallback & np.roll(is_fallback, 1)) | np.isin(
                last_chars, bounds
            )
            fallback_ids = self.unknown_id
        ids = np.repeat(pieces, counts).astype(np.int32)
        ids[ids == self.fallback] = fallback_ids
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts)[last_chars.searchsorted(bounds)].astype(np.int32),
            ids,
        )

    def _walk_trie(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the trie state of the longest prefix match starting at each character, within its word."""
        states = np.zeros(len(code_points), np.int64)
        ends = np.repeat(bounds[1:], np.diff(bounds))
        starts, depth = np.arange(len(code_points)), 0
        while len(starts):
            next_states = (
                self.steps.get_indexer(
                    states[starts] << 21 | code_points[starts + depth]
                )
                + 1
            )
            starts, depth = starts[next_states > 0], depth + 1
            states[starts] = next_states[next_states > 0]
            starts = starts[starts + depth < ends[starts]]
        return states

    def _shortest_paths(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last character position and piece id of each arc on the shortest paths."""
        positions = np.arange(len(states))
        max_lengths = self.sizes[self.arcs[self.arc_bounds[states + 1] - 1]]
        bounds = np.append(
            0,
            np.flatnonzero(
                np.maximum.accumulate(positions + max_lengths - 1) == positions
            )
            + 1,
        )
        best_pieces = self._arrivals(states, bounds)
        backpointers = positions - self.sizes[best_pieces]

        on_path = np.zeros(len(states), bool)
        cursors = bounds[1:] - 1
        starts = bounds[:-1]
        while len(cursors) > FEW_SEGMENTS:
            on_path[cursors] = True
            cursors = backpointers[cursors]
            cursors, starts = cursors[cursors >= starts], starts[cursors >= starts]
        for pos, start in zip(cursors, starts):
            while pos >= start:
                on_path[pos], pos = True, backpointers[pos]
        return np.flatnonzero(on_path), best_pieces[on_path]

    def _arrivals(self, states: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the last piece of the shortest path from the segment start through each character.

        Keeping only the best piece per position loses no paths, because each prefix has a unique BPE encoding.
        """
        best_costs = np.full(len(states), inf)
        best_pieces = np.zeros(len(states), np.int64)
        cursors, ends = bounds[:-1], bounds[1:]
        path_costs = np.zeros(len(cursors))
        prev_pieces = np.full(len(cursors), self.fallback)
        while len(cursors) > FEW_SEGMENTS:
            counts = self.arc_bounds[states[cursors] + 1] - (
                first_arcs := self.arc_bounds[states[cursors]]
            )
            pieces = self.arcs[concat_ranges(first_arcs, counts)]
            sources = np.repeat(np.arange(len(cursors)), counts)
            allowed = self._allowed(prev_pieces[sources], pieces)
            pieces = pieces[allowed]
            sources = sources[allowed]
            targets = cursors[sources] + self.sizes[pieces] - 1
            new_costs = path_costs[sources] + self.weights[pieces]
            is_better = new_costs < best_costs[targets]
            best_costs[targets[is_better]], best_pieces[targets[is_better]] = (
                new_costs[is_better],
                pieces[is_better],
            )
            cursors, ends = cursors[cursors + 1 < ends], ends[cursors + 1 < ends]
            cursors, path_costs, prev_pieces = (
                cursors + 1,
                best_costs[cursors],
                best_pieces[cursors],
            )

        # Finish the longest segments, such as long runs of a single letter, in a scalar loop.
        get_arcs = lru_cache(maxsize=2**16)(self._arcs_from)
        state_view, cost_view, piece_view = map(
            memoryview, (states, best_costs, best_pieces)
        )
        for start, end, path_cost, prev_piece in zip(
            cursors.tolist(), ends.tolist(), path_costs.tolist(), prev_pieces.tolist()
        ):
            for pos in range(start, end):
                for piece, end_offset, weight in get_arcs(state_view[pos], prev_piece):
                    if path_cost + weight < cost_view[pos + end_offset]:
                        cost_view[pos + end_offset], piece_view[pos + end_offset] = (
                            path_cost + weight,
                            piece,
                        )
                path_cost = cost_view[pos]
                prev_piece = piece_view[pos]
        return best_pieces

    def _arcs_from(self, state: int, prev_piece: int) -> list[tuple[int, int, float]]:
        """Return ``(piece id, length - 1, weight)`` for each piece of ``state`` that may follow ``prev_piece``."""
        pieces = self.arcs[self.arc_bounds[state] : self.arc_bounds[state + 1]]
        arcs = zip(
            pieces.tolist(),
            (self.sizes[pieces] - 1).tolist(),
            self.weights[pieces].tolist(),
        )
        return [arc for arc in arcs if self._may_follow(prev_piece, arc[0])]

    def _allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of piece pairs that may be adjacent. Pairs are checked lazily and cached."""
        pairs = left << 31 | right
        entries = self.known_pairs[pairs % PAIR_CACHE_SIZE]
        if (is_cache_miss := entries >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_cache_miss], return_inverse=True)
            new_entries = new_pairs << 1 | [
                self._may_follow(*divmod(pair, 2**31)) for pair in new_pairs.tolist()
            ]
            self.known_pairs[new_pairs % PAIR_CACHE_SIZE], entries[is_cache_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return np.flatnonzero(entries & 1)

    def _may_follow(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in BPE order and check that no merge across their boundary takes priority."""
        if left not in self.histories or right not in self.histories:
            return True
        left_history = iter(self.histories[left])
        right_history = iter(self.histories[right])
        (_, left_symbol, left_priority), (right_symbol, _, right_priority) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_priority = self.priorities.get(left_symbol + right_symbol, inf)
            if (
                boundary_priority < left_priority
                and boundary_priority <= right_priority
            ):
                return False
            if left_priority == right_priority == inf:
                return True
            if left_priority <= right_priority:
                _, left_symbol, left_priority = next(left_history)
            else:
                right_symbol, _, right_priority = next(right_history)


def encode_texts(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """Encode ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null or empty text has no tokens and counts as a successful round trip. A literal ``SPACE_MARK`` decodes to a
    space, model normalisation is not reversed, and invalid UTF-8 is repaired before encoding. Rows are encoded
    independently, including duplicates, with no shuffle.
    """
    get_transducer = broadcast_model(docs.sparkSession, transducer)

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = get_transducer().encode(texts)
        round_trip = pc.equal(get_transducer().decode(ids), texts.fill_null(""))
        return to_struct_array(
            token_ids=ids, n_tokens=ids.value_lengths(), round_trip=round_trip
        )

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return add_fields(
        docs,
        batched_text_udf(encode, schema, ENCODING_CHUNK_BYTES)(make_valid_utf8("text")),
    )


def decode_tokens(df: DataFrame, transducer: Transducer) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    A null list decodes to an empty string. Control tokens are dropped, null and unknown ids become
    ``UNKNOWN_SURFACE``, and each invalid UTF-8 byte becomes U+FFFD.
    """
    get_transducer = broadcast_model(df.sparkSession, transducer)

    def decode(token_ids: pa.Array) -> pa.Array:
        return get_transducer().decode(token_ids)

    return add_fields(
        df, struct(arrow_udf(decode, "string")("token_ids").alias("text"))
    )
