"""Tests for the streaming BPE encoder and decoder, using the `tokenizers` library as the reference."""

import hashlib
import json
import os
import random
import tracemalloc
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from basketflow.llm.bpe import DEFAULT_TOKENIZER, TOKENIZER_DIR_ENV_VAR, BytePairCodec
from basketflow.llm.queries import token_digests
from basketflow.llm.transducer import Decoder, Encoder, required_lookahead
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_words
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"'srelv a\n\t1!ΣİßA😀\x1c\x85\xa0",
    "  ",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
    "...",
]
EDGE_CASE_FRAGMENTS += [
    "\N{COMBINING ACUTE ACCENT}",
    "\N{HANGUL CHOSEONG KIYEOK}",
    "\N{HANGUL JUNGSEONG A}",
]


def tokenizer_json(filename=DEFAULT_TOKENIZER):
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(encoding="utf-8")


def round_trip_with_library(reference_tokenizer, text):
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), reference_tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def tools(request):
    """Return an encoder with a three-character chunk size, a decoder and the reference tokenizer."""
    config_json = tokenizer_json(request.param)
    return (
        Encoder(config_json, chunk_chars=3),
        Decoder(config_json),
        Tokenizer.from_str(config_json),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    | st.text(max_size=40)
)
def test_chunked_round_trip_matches_reference(tools, text):
    encoder, decoder, reference_tokenizer = tools
    ids = b"".join(encoder.encode(text))
    assert (
        ids,
        "".join(decoder.decode(ids, chunk_tokens=2)),
    ) == round_trip_with_library(reference_tokenizer, text)


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 60_000), max_size=20))
def test_token_by_token_decoding_matches_reference(tools, ids):
    _, decoder, reference_tokenizer = tools
    decoded = "".join(decoder.decode(np.array(ids, "<u4").tobytes(), chunk_tokens=1))
    assert decoded == reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_encodes_words_longer_than_lookahead(tools):
    encoder, _, reference_tokenizer = tools
    for text in (
        "a" * 3001,
        "".join(generate_words(1, 900)),
        "-" * 2000 + "'s",
        "漢字" * 500,
        "😀" * 700,
        " " * 2000 + "x",
    ):
        assert (
            b"".join(encoder.encode(text))
            == round_trip_with_library(reference_tokenizer, text)[0]
        )


def test_encoding_matches_reference_for_basic_multilingual_plane():
    encoder = Encoder(tokenizer_json())
    reference_tokenizer = Tokenizer.from_str(tokenizer_json())
    texts = [
        f"a{chr(code_point)}!{chr(code_point)}"
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for text, expected in zip(
        texts, reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        assert (
            np.frombuffer(b"".join(encoder.encode(text)), "<u4").tolist()
            == expected.ids
        ), ascii(text)


def test_memory_is_bounded_for_very_long_word():
    encoder = Encoder(tokenizer_json(), chunk_chars=500)
    word = "".join(generate_words(2, 9000))
    tracemalloc.start()
    output_bytes = sum(len(chunk) for chunk in encoder.encode(word))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 40_000 < output_bytes / 2


def test_required_lookahead_accounts_for_merge_chains():
    assert required_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    assert required_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    with pytest.raises(ValueError, match="comes before"):
        required_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(10))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 6:
        if "".join(merge := tuple(rng.choices(tokens, k=2))) not in tokens:
            merges.append(merge)
            tokens.append("".join(merge))
    model = models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for text in ("".join(rng.choices(tokens, k=25)) for _ in range(30)):
        lookahead_start = len(text) - required_lookahead(merges)
        stable_ids = [
            token.id
            for token in model.tokenize(text)
            if token.offsets[1] <= lookahead_start
        ]
        for suffix in product(tokens, repeat=2):
            assert [token.id for token in model.tokenize(text + "".join(suffix))][
                : len(stable_ids)
            ] == stable_ids


def test_rejects_non_streamable_tokenizer_config():
    with pytest.raises(ValueError, match="can be streamed"):
        Encoder(
            json.dumps({**json.loads(tokenizer_json()), "normalizer": {"type": "NFKD"}})
        )


def test_round_trip_handles_edge_cases_and_column_name_collisions(spark, frame):
    codec = BytePairCodec.load(
        spark, str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json"))
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "São 😀\n"),
        (3, "twice"),
        (3, "twice"),
        (4, " ".join(generate_words(3, 1000) * 150)),
    ]
    encoded_df = codec.encode(
        frame(DOCUMENT_SCHEMA, rows).selectExpr(
            "*", "'old' AS n_tokens", "7 AS kept_0", "8 AS `a.b`"
        )
    )
    assert encoded_df.columns == ["doc_id", "kept_0", "a.b", "n_tokens", "token_ids"]
    assert_same_rows(
        codec.decode(encoded_df).select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert collect_rows(codec.decode(codec.encode(frame(DOCUMENT_SCHEMA, [])))) == []


def test_token_digests_match_reference(spark, sample_tables):
    sf_dir = sample_tables / "sf0.001"
    reference_tokenizer = Tokenizer.from_str(tokenizer_json())
    expected = []
    for doc_id, text in collect_rows(
        spark.read.parquet(str(sf_dir / "documents.parquet")).select("doc_id", "text")
    ):
        ids, decoded = round_trip_with_library(reference_tokenizer, text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(token_digests(spark, str(sf_dir)), expected)
