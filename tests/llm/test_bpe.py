import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
)
from tidegate.llm import bpe
from tidegate.llm.pretokenizer import find_pretoken_starts
from tidegate.llm.texts import Texts
from tidegate.llm.vocabulary import Vocabulary, resolve_tokenizer_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARACTERS = "''' \n\t\x1c\x85\xa0 　stmdrevlŚé漢😀1²!."
TOKENIZER_TEST_TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    *(generate_prose(seed) for seed in range(50)),
    *(
        "".join(random.Random(seed).choices(EDGE_CASE_CHARACTERS, k=seed % 14))
        for seed in range(3000)
    ),
    *("a" * size for size in (95, 96, 97, 5000)),
    "".join(random.Random(0).choices("theand", k=3000)),
    "<|endoftext|> we'll've" + " " * 300,
    "".join(
        f"{chr(codepoint)}'s 1{chr(codepoint)}"
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def build_tiktoken_encoding(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def encode_to_ids(encoder, texts):
    return [
        unpack_ids(ids)
        for ids in encoder.encode(Texts.of(pa.array(texts, pa.string())))
        .to_arrow()
        .to_pylist()
    ]


@given(strategies.lists(strategies.text(EDGE_CASE_CHARACTERS, max_size=12), max_size=6))
@settings(max_examples=300, deadline=None)
def test_pretokenizer_matches_reference_regex(texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    pretokens = Texts(
        batch.data, np.append(find_pretoken_starts(batch), len(batch.data))
    ).to_arrow(pa.string())
    assert pretokens.to_pylist() == [
        match for text in texts for match in regex.findall(PATTERN, text)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(name):
    encoder = bpe.Encoder(Vocabulary.from_ranks(resolve_tokenizer_path(name)))
    assert encode_to_ids(encoder, TOKENIZER_TEST_TEXTS) == list(
        map(build_tiktoken_encoding(name).encode_ordinary, TOKENIZER_TEST_TEXTS)
    )


def test_token_ids_match_huggingface_tokenizers():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in TOKENIZER_TEST_TEXTS
    ]
    assert (
        encode_to_ids(
            bpe.Encoder(Vocabulary.from_tokenizer_json(path)), TOKENIZER_TEST_TEXTS
        )
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_cache_eviction_does_not_change_token_ids(vocabulary):
    encoder = bpe.Encoder(vocabulary, cached_slices=20)
    reference = build_tiktoken_encoding()
    for text in [generate_prose(seed % 7) for seed in range(15)]:
        assert encode_to_ids(encoder, [text]) == [reference.encode_ordinary(text)]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    docs = documents(spark, rows, ids=1, offsets=2, decoded=3, kept=4)
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    reference = build_tiktoken_encoding()
    result = decoded_df.collect()
    assert (
        len(result) == len(rows)
        and get_executed_plan(decoded_df).count("hashpartitioning") == 0
    )
    for row in result:
        ids = reference.encode_ordinary(row.text or "")
        token_lengths = [len(token) for token in reference.decode_tokens_bytes(ids)]
        assert (unpack_ids(row.ids), row.decoded, row.kept) == (
            ids,
            (row.text or "").encode(),
            4,
        )
        assert unpack_ids(row.offsets) == np.cumsum([0, *token_lengths])[:-1].tolist()


def test_decodes_byte_range_using_offsets(spark, vocabulary):
    encoded_df = bpe.encode(documents(spark, ["one two three four", None]), vocabulary)
    decoded_df = bpe.decode_byte_range(encoded_df, vocabulary, lit(3), lit(8))
    assert [row.decoded for row in decoded_df.orderBy("doc_id").collect()] == [
        b" two three",
        b"",
    ]


def test_replaces_invalid_utf8_and_skips_unknown_ids(spark, vocabulary):
    invalid_df = spark.sql(
        "SELECT string(X'61FF') AS text, X'FFFFFFFF4000000001' AS unknown"
    )
    assert (
        bpe.decode(bpe.encode(invalid_df, vocabulary), vocabulary).first().decoded
        == "a�".encode()
    )
    assert bpe.decode(invalid_df, vocabulary, "unknown").first().decoded == b"a"


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
