"""Fingerprints and counts of words against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clinarc.llm import wordhash
from clinarc.llm.quality_rules import MEASURES, measure_text

WORDS = st.sampled_from(["a", "b", "B", "é", "ab", "#", "|x", "日本", "\n", " ", "\t", "\r\n", "a b c d e", "a b c d e\n"])
TEXTS = st.lists(st.one_of(st.none(), st.lists(WORDS, max_size=40).map("".join)), max_size=6)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_equal_words_have_equal_fingerprints(texts):
    found = list(wordhash.document_words(pa.array(texts, pa.string())))
    names = {}
    for text, hashes in zip(texts, found, strict=True):
        lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words_of(text)]
        assert len(lowered) == len(hashes)
        for word, value in zip(lowered, hashes.tolist(), strict=True):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)
    assert wordhash.count_words(pa.array(texts, pa.string())).tolist() == [len(words_of(t)) for t in texts]


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_measures_agree_with_plain_counting(texts):
    found = measure_text.func(pa.array(texts, pa.string())).to_pylist()
    for text, got in zip(texts, found, strict=True):
        words, whole = words_of(text), text or ""
        lines = [line for line in whole.split("\n") if words_of(line)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        want = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", whole)), len(re.findall("[A-Z]", whole)),
            len(lines), len(lines) - len(set(lines)), len(repeated),
        )
        assert got == dict(zip(MEASURES, want, strict=True))


def test_blocks_and_slices_change_nothing(monkeypatch):
    texts = ["one two", None, "", "three " * 50, "four"]
    whole = [w.tolist() for w in wordhash.document_words(pa.array(texts))]
    monkeypatch.setattr(wordhash, "BLOCK_BYTES", 8)
    assert [w.tolist() for w in wordhash.document_words(pa.array(texts))] == whole
    assert [w.tolist() for w in wordhash.document_words(pa.array(["x", *texts]).slice(1))] == whole


def test_short_texts_are_one_shingle():
    one, two = (np.array(x, np.uint64) for x in ([1, 2], [2, 1]))
    assert len(wordhash.shingle_set(one, 3)) == 1
    assert wordhash.shingle_set(one, 3) != wordhash.shingle_set(two, 3)
    assert len(wordhash.shingle_set(one[:0], 3)) == 0
