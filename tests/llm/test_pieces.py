"""Tests for the tokenizer transducer, using the SentencePiece library as the reference."""

import os
import random
from itertools import product
from string import ascii_letters
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from postroom.llm import piece_transducer, plans
from postroom.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from postroom.llm.piece_transducer import (
    DEFAULT_MODEL,
    UNKNOWN_SURFACE,
    Transducer,
    decode_tokens,
    encode_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    load_sample_documents,
)
from tests.rows import assert_same_rows


@pytest.fixture(scope="module")
def transducer():
    return Transducer.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def make_random_model(algorithm, rng, piece_type=PieceType.NORMAL):
    """Return a serialized model with random pieces over a three-character alphabet. BPE scores often tie."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = algorithm
    model.normalizer_spec.add_dummy_prefix = rng.random() < 0.5
    model.normalizer_spec.remove_extra_whitespaces = rng.random() < 0.5
    model.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    multichar_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab" + SPACE_MARK, repeat=size)
    ]
    for text in ["a", "b", SPACE_MARK, *rng.sample(multichar_pieces, 60)]:
        model.pieces.add(
            piece=text,
            type=piece_type,
            score=-rng.randrange(1, 9 if algorithm == "BPE" else 10**4),
        )
    return model.SerializeToString()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text("ethan =-\n" + SPACE_MARK)
        | st.integers(1, 40).map(" ".__mul__)
    ).map("".join)
)
def test_encode_matches_sentencepiece(transducer, library, text):
    token_ids = transducer.encode(pa.array([text]))
    assert token_ids.to_pylist() == [library.encode(text)]
    assert transducer.decode(token_ids).to_pylist() == [text.replace(SPACE_MARK, " ")]
    with patch.object(piece_transducer, "FEW_SEGMENTS", 0):
        assert transducer.encode(pa.array([text])) == token_ids


@pytest.mark.parametrize(
    "letters", ["a", " ", "=-", "acgt", ascii_letters, "日本語の文章🙂"]
)
def test_vectorized_steps_are_bounded_for_long_text_without_word_boundaries(
    transducer, library, letters
):
    text = "".join(random.Random(9).choices(letters, k=100_000))
    with patch.object(
        Transducer, "_allowed", autospec=True, side_effect=Transducer._allowed
    ) as allowed_spy:
        assert transducer.encode(pa.array([text])).to_pylist() == [library.encode(text)]
    assert allowed_spy.call_count <= len(text) / piece_transducer.FEW_SEGMENTS


def test_encode_matches_sentencepiece_for_concatenated_pieces(transducer, library):
    rng = random.Random(5)
    texts = [
        library.decode(rng.choices(range(259, 32000), k=30)).replace(" ", "")
        for _ in range(300)
    ]
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31999)))
def test_decode_matches_sentencepiece(transducer, library, token_ids):
    ids_with_bos_eos = [1, *token_ids, 2]
    assert transducer.decode(pa.array([ids_with_bos_eos])).to_pylist() == [
        library.decode(ids_with_bos_eos)
    ]


@pytest.mark.parametrize("algorithm", ["UNIGRAM", "BPE"])
def test_encode_matches_sentencepiece_for_random_models(algorithm):
    rng = random.Random(6)
    for _ in range(30):
        model_bytes = make_random_model(algorithm, rng)
        texts = [
            "".join(rng.choices("aaabb  ?", k=rng.randrange(30))) for _ in range(60)
        ]
        encoded = Transducer.compile(PieceModel.parse(model_bytes)).encode(
            pa.array(texts)
        )
        assert encoded.to_pylist() == SentencePieceProcessor(
            model_proto=model_bytes
        ).encode(texts)


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_encode_matches_sentencepiece_with_precompiled_charsmap(
    library, rule, squeezes_spaces
):
    rng = random.Random(8)
    parse_proto = sentencepiece_model_pb2.ModelProto.FromString
    model = parse_proto(library.serialized_model_proto())
    normalizer_spec = parse_proto(
        SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    ).normalizer_spec
    model.normalizer_spec.precompiled_charsmap = normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeezes_spaces
    model_bytes = model.SerializeToString()
    edge_case_chars = (
        "aeA  \t\n\0\x01\u00a0\u0301\u0302\u0323\u1100\u1161\u11a8\u200bｶﾞﬁ½¨㍿ﷺ"
        + SPACE_MARK
    )
    texts = [
        "".join(rng.choices(edge_case_chars, k=rng.randrange(12))) for _ in range(3000)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(20)) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    transducer = Transducer.compile(PieceModel.parse(model_bytes))
    reference = SentencePieceProcessor(model_proto=model_bytes)
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(
        [text or "" for text in texts]
    )
    assert transducer.encode(pa.array([None, ""])).to_pylist() == [[], []]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            make_random_model("BPE", random.Random(7), PieceType.USER_DEFINED)
        )


def test_edge_case_rows_round_trip(spark, transducer, library):
    rows = [
        *assign_doc_ids([*EDGE_CASE_TEXTS, "ab" * 100_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = encode_texts(create_documents_df(spark, rows), transducer)
    decoded_df = decode_tokens(encoded_df, transducer).select(
        "doc_id", "text", "n_tokens", "round_trip"
    )
    assert_same_rows(
        decoded_df,
        [
            (doc_id, text or "", len(library.encode(text or "")), True)
            for doc_id, text in rows
        ],
    )
    assert encode_texts(create_documents_df(spark, []), transducer).count() == 0


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, transducer):
    tokens_df = spark.createDataFrame(
        [(None,), ([],), ([None, 10**6],)], "token_ids array<int>"
    )
    assert_same_rows(
        decode_tokens(tokens_df, transducer).select("text"),
        [("",), ("",), (2 * UNKNOWN_SURFACE,)],
    )


def test_piece_tokens_plan_matches_sentencepiece_on_sample_data(
    spark, data_root, library
):
    data_dir = f"{data_root}/sf0.01"
    encoded = [
        (doc_id, tuple(library.encode(text)))
        for doc_id, text in load_sample_documents(data_dir)
    ]
    assert_same_rows(
        plans.piece_tokens(spark, data_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )
