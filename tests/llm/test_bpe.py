"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import os
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import queries
from furrow.llm.bpe import BpeCodec, Vocabulary, decode_tokens, encode_texts
from furrow.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_edge_case_df
from tests.support.tables import assert_same_rows

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoders(request):
    vocabulary = Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"]) / f"{request.param}.tiktoken"
    )
    return BpeCodec(vocabulary), build_reference_encoder(vocabulary)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("aeinst' \n\t\x1c\x85\xa00.é")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(encoders, texts):
    codec, reference_encode = encoders
    token_ids = codec.encode([*texts, "<|endoftext|>"])
    assert token_ids.to_pylist() == list(
        map(reference_encode, [*texts, "<|endoftext|>"])
    )
    assert codec.decode(token_ids[:-1]).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", max_size=30)),
)
def test_encoding_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    tokens, texts
):
    vocabulary = Vocabulary(
        BYTE_VOCABULARY
        | {token.encode(): 256 + rank for rank, token in enumerate(tokens)}
    )
    assert BpeCodec(vocabulary).encode(texts).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_encodes_single_long_pretoken(encoders):
    codec, reference_encode = encoders
    pretoken = "thequickbrownfoxaaaaaaa" * 500
    assert codec.encode([pretoken]).to_pylist() == [reference_encode(pretoken)]
    assert codec.decode(codec.encode([pretoken * 40])).to_pylist() == [
        pretoken.encode() * 40
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary({b"a": 0})


def test_token_digests_match_tiktoken(spark, sample):
    reference_encode = build_reference_encoder(queries.load_multilingual_vocabulary())
    expected = []
    for doc in sample["documents"]:
        token_ids = reference_encode(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert_same_rows(queries.token_digests(spark, sample.folder), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_round_trip(spark, rows):
    vocabulary = queries.load_multilingual_vocabulary()
    docs_df = create_edge_case_df(spark, rows).withColumnRenamed("key", "token_ids")
    decoded_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary).select(
        "doc_id", "decoded"
    )
    assert_same_rows(
        decoded_df, [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    )


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [-1], [256]]
    tokens_df = create_local_df(
        spark, [(token_ids,) for token_ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    assert [
        row.decoded
        for row in decode_tokens(tokens_df, Vocabulary(BYTE_VOCABULARY)).collect()
    ] == [b"hi", b"", *[None] * 4]
