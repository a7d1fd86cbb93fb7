import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablespoon.llm.byte_pairs import (
    SPLIT_PATTERN,
    decode_tokens,
    default_ranks_file,
    encode_texts,
    load_byte_pairs,
)

SCHEMA = "doc_id long, text string, token_ids string, decoded int"


@pytest.fixture(scope="module")
def plain():
    with open(default_ranks_file(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\x1c\x85\u2003\u3000'sa-1é漢"))))
def test_same_ids_as_the_plain_encoder(plain, text):
    coder = load_byte_pairs(default_ranks_file())
    ids = coder.encode(text)
    assert ids.tolist() == plain.encode_ordinary(text)
    assert coder.decode(ids) == text.encode()


def test_runs_of_equal_characters(plain):
    rng = random.Random(3)
    coder = load_byte_pairs(default_ranks_file())
    for _ in range(3000):
        text = "".join(rng.choice("a-= \n'_0é") * rng.choice([1, 2, 3, 7, 40]) for _ in range(6))
        assert coder.encode(text).tolist() == plain.encode_ordinary(text)


def test_spans_cover_split_characters():
    coder = load_byte_pairs(default_ranks_file())
    text = "a 漢𓀀 b"
    ids = coder.encode(text)
    starts, ends = coder.spans(ids)
    assert starts[0] == 0 and ends[-1] == len(text)
    for i in range(len(ids)):
        whole = text[starts[i] : ends[i]].encode()
        assert coder.decode(ids[i : i + 1]) in whole
    assert np.any(starts[1:] < ends[:-1])  # some character is split between tokens


def test_round_trip_of_odd_rows(spark, plain):
    long_text = "wörd, 12  \n" * 200_000
    texts = ["", None, " ", "it's  <|endoftext|>\r\n", "漢字" * 500, long_text, "same", "same"]
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)]
    encoded = encode_texts(spark.createDataFrame(rows, SCHEMA), spans=True)
    spans = {r["doc_id"]: r for r in encoded.where("doc_id in (3, 6)").collect()}
    assert spans[6]["starts"] == [0] and spans[6]["ends"] == [4]
    got = {r["doc_id"]: r for r in decode_tokens(encoded).collect()}
    assert len(got) == len(rows)
    for key, text, *_ in rows:
        ids = plain.encode_ordinary(text or "")
        assert got[key]["n_tokens"] == len(ids)
        assert got[key]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[key]["text"] == (text or "") and bytes(got[key]["decoded"]) == (text or "").encode()


def test_ids_cut_within_a_character(spark):
    ids = load_byte_pairs(default_ranks_file()).encode("𓀀").tolist()
    rows = spark.createDataFrame([(1, ids[:-1]), (2, None), (3, [])], "doc_id long, token_ids array<int>")
    texts = {r["doc_id"]: r["text"] for r in decode_tokens(rows).collect()}
    assert "�" in texts[1] and texts[2] == texts[3] == ""


def test_empty_table(spark):
    assert decode_tokens(encode_texts(spark.createDataFrame([], SCHEMA))).collect() == []
