"""Tests for BPE encoding and decoding against ``tokenizers``, plus lexicon unit tests."""

from __future__ import annotations

import base64
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ridgebeam.llm import bpe
from ridgebeam.llm.bpe_vocabulary import Vocabulary
from ridgebeam.llm.lexicon import Lexicon
from ridgebeam.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"''  \n\t\r\x1c\x85 stdmS1²é中😀!<|",
    "re",
    "ll",
    "ve",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(str(TOKENIZER_DIR / bpe.DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_json((TOKENIZER_DIR / bpe.DEFAULT_TOKENIZER).read_bytes())


def make_edge_case_texts(count):
    rng = Random(11)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def expected_ids(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_bpe_merges_match_reference_tokenizer(library, vocabulary):
    rng = Random(12)
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x110000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *make_edge_case_texts(20_000),
        "a" * 999,
        " " * 777,
        "".join(rng.choices("etaoin", k=9000)),
    ]
    texts.append("".join(f"{character}'s" for character in unicode_chars[:40_000]))
    encoded = bpe.encode_texts(vocabulary, Lexicon.compile({}), pa.array(texts))
    assert encoded.to_pylist() == expected_ids(library, texts)
    assert vocabulary.spell(encoded).to_pylist() == texts


@pytest.mark.parametrize("lexicon_words", [0, 40, 100_000])
def test_dataframe_round_trips_for_any_lexicon_size(spark, library, lexicon_words):
    texts = (
        make_edge_case_texts(400)
        + 2 * EDGE_CASE_TEXTS
        + ["a very long text, " * 150_000]
    )
    docs_df = make_documents(spark, texts)
    tokenizer = bpe.compile_tokenizer(docs_df, lexicon_words=lexicon_words)
    encoded_df = docs_df.withColumn("ids", tokenizer.encode(col("text")))
    actual = collect_by_id(
        encoded_df.withColumn("back", tokenizer.decode(col("ids"))), "ids", "back"
    )
    assert actual == list(
        zip(expected_ids(library, texts), [text or "" for text in texts])
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(spark, name):
    lines = map(bytes.split, (TOKENIZER_DIR / name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        *make_edge_case_texts(2000),
        *EDGE_CASE_TEXTS[1:],
        "\n".join(tokens),
        "".join(tokens[::3]),
    ]
    docs_df = make_documents(spark, texts)
    tokenizer = bpe.compile_tokenizer(
        docs_df, str(TOKENIZER_DIR / name), lexicon_words=500
    )
    round_trip_df = docs_df.withColumn("trip", tokenizer.round_trip(col("text")))
    expected = [(reference.encode_ordinary(text), text) for text in texts]
    assert collect_by_id(round_trip_df, "trip.ids", "trip.decoded") == expected


def test_ranked_token_unreachable_by_merges_keeps_its_id():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    content = b"".join(
        b"%b %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    tables = Vocabulary.from_ranks(content), Lexicon.compile({})
    assert bpe.encode_texts(*tables, pa.array(["abc", "abca"])).to_pylist() == [
        [256],
        [*b"abca"],
    ]


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library):
    rng = Random(13)
    id_lists = [[rng.randrange(300) for _ in range(6)] for _ in range(200)] + [
        [50256, 60000],
        [],
    ]
    ids_df = create_small_dataframe(
        spark, enumerate([*id_lists, None, [None, -1]]), "doc_id long, ids array<int>"
    )
    decoded = bpe.compile_tokenizer(make_documents(spark, [])).decode(col("ids"))
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_by_id(ids_df.withColumn("text", decoded), "text") == [
        *expected,
        "",
        "",
    ]


WORDS = st.text("ab", max_size=5).map(str.encode)


@settings(deadline=None, database=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_lexicon_lookup_matches_source_dict(entries, extra_words):
    words = [*entries, *extra_words]
    is_known, word_indices, ids = Lexicon.compile(entries).lookup(
        pa.array(words, pa.binary())
    )
    assert is_known.tolist() == [word in entries for word in words]
    for i, word in enumerate(words):
        assert ids[word_indices == i].tolist() == entries.get(word, [])


def test_lexicon_shares_suffix_states():
    stems = {b"b": 1, b"r": 2, b"s": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {
        stem + suffix: [a, b]
        for stem, a in stems.items()
        for suffix, b in suffixes.items()
    }
    # Expected states: initial, after a stem, after "i", "in" and "e", end of word, and past the end.
    assert Lexicon.compile(entries).n_states == 7


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json((TOKENIZER_DIR / "word_bpe_49k.json").read_bytes())
