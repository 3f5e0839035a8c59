import base64
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import queries, tables
from cellmeter.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_ids, encode_texts
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_docs_df,
    generate_text,
    read_table_columns,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return tables.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def library_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], tables.MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_sample_document_encoding_matches_tiktoken(spark, sample_dir, library_ids):
    expected = [
        (
            doc_id,
            len(ids := library_ids(text)),
            sha256(pack_token_ids(ids)),
            sha256(text),
        )
        for doc_id, text in read_table_columns(
            sample_dir, "documents", "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(queries.byte_bpe(spark, sample_dir)) == expected


assigned_characters = st.characters(exclude_categories=["Cs", "Cn"])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(assigned_characters) | st.text("aeiou'st \n\t\x1c\x85é1."),
        min_size=1,
        max_size=40,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, library_ids, texts):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == [pack_token_ids(library_ids(text)) for text in texts]
    assert tokenizer.decode(encoded).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_character_classes_match_tiktoken(tokenizer, library_ids, plane):
    code_points = [
        cp for cp in range(plane << 16, plane + 1 << 16) if not 0xD800 <= cp < 0xE000
    ]
    # The apostrophe attaches to a preceding symbol but starts a new pre-token after a letter or digit.
    texts = [f"{chr(cp)}'s" for cp in code_points]
    encoded_pairs = zip(
        texts, tokenizer.encode(pa.array(texts)).to_pylist(), strict=True
    )
    assert (
        sum(ids != pack_token_ids(library_ids(text)) for text, ids in encoded_pairs)
        == 0
    )


@pytest.mark.parametrize("others", [0, 20])
def test_equal_rank_pairs_merge_leftmost_first(others):
    custom_tokenizer = Tokenizer(
        [bytes([byte]) for byte in range(256)] + [b"aa", b"xyz"]
    )
    texts = ["aaaaa", "xyz", "xyzz", *(f"aaaa{chr(98 + n)}" for n in range(others))]
    expected = [[256, 256, 97], [257], list(b"xyzz")]
    assert custom_tokenizer.encode(pa.array(texts)).to_pylist()[:3] == [
        *map(pack_token_ids, expected)
    ]


@pytest.mark.parametrize("as_binary", [False, True])
def test_edge_case_long_and_duplicate_texts_round_trip(
    spark, tokenizer, library_ids, as_binary
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<|endoftext|>",
        generate_text(1, 100_000),
        generate_text(2, 4_000).replace(" ", ""),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, texts), "token_ids", "decoded"
    )
    decoded_df = decode_ids(
        encode_texts(docs_df, tokenizer, packed=as_binary), tokenizer
    )
    convert_ids = pack_token_ids if as_binary else list
    expected = [
        (convert_ids(library_ids(text)), (text or "").encode()) for text in texts
    ]
    assert column(decoded_df, "token_ids", "decoded") == expected


def test_handles_null_token_ids_and_empty_input(spark, tokenizer, library_ids):
    df = create_df(
        spark, [(None,), ([None, *library_ids("hi")],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_ids(df, tokenizer).collect()] == [b"", b"hi"]
    assert encode_texts(create_docs_df(spark, []), tokenizer).count() == 0
