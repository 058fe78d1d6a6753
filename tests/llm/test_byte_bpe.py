"""Byte-level BPE against the public encoder, and changes against encoding anew."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinarc.llm import byte_bpe

RANKS = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
WORDS = byte_bpe.vocabulary(RANKS)
PUBLIC = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, mergeable_ranks=WORDS.ids, special_tokens={})

TEXTS = st.text(st.one_of(st.sampled_from("abethr ,.\n\t'sé1"), st.characters(exclude_categories=["Cs"])), max_size=80)


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS)
def test_encoding_and_extension(text, more):
    ids = WORDS.encode(text)
    assert ids.tolist() == PUBLIC.encode_ordinary(text)
    assert WORDS.decode(ids) == text.encode()
    assert WORDS.extend(text, ids, more).tolist() == PUBLIC.encode_ordinary(text + more)


def test_long_texts_are_split_in_windows(monkeypatch):
    monkeypatch.setattr(byte_bpe, "WINDOW", 7)
    for text in ("one  two   three\n\n four's  ", "a" * 50 + "   " * 9 + "b", " " * 40):
        assert WORDS.encode(text).tolist() == PUBLIC.encode_ordinary(text)


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=60), st.integers(0, 60), st.integers(0, 60), st.text("abthe ", max_size=9))
def test_edits_equal_a_new_encoding(data, start, end, new):
    data = b"there are other ways to go about it " * 4 + data
    start, end = sorted((start, end))
    edited = byte_bpe.PrefixTokens(WORDS, data)
    edited.replace(start, end, new.encode())
    assert edited.data == data[:start] + new.encode() + data[end:]
    assert edited.last == byte_bpe.PrefixTokens(WORDS, edited.data).last
    assert edited.encoding() == WORDS.merge(edited.data)


def test_edits_leave_far_entries_alone():
    tokens = byte_bpe.PrefixTokens(WORDS, b"x" + b"letters " * 500)
    assert tokens.replace(10, 12, b"q") < 200


def test_columns(spark):
    rows = [(1, "To be, or not", " to be"), (2, None, None), (3, "", "  x"), (3, "", "  x"), (None, "word" * 5000, "s")]
    table = spark.createDataFrame(rows, "ids long, text string, more string")
    coded = table.withColumn("coded", byte_bpe.token_ids("text", RANKS))
    found = coded.select("text", "more", "coded", byte_bpe.decoded_bytes("coded", RANKS).alias("back"), byte_bpe.extended_ids("text", "coded", "more", RANKS).alias("grown"))
    for text, more, ids, back, grown in found.collect():
        assert ids == PUBLIC.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")
        assert grown == PUBLIC.encode_ordinary((text or "") + (more or ""))
    assert coded.where(F.lit(False)).collect() == []


def test_incomplete_rank_files_are_refused():
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.Vocabulary(b"YQ== 0")
