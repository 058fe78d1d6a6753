"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinarc.llm.periodic_runs import find_runs, periodic_runs, text_runs


def all_runs(words, least_words, least_periods):
    """Every maximal stretch whose smallest period fits, found by trying each period."""
    found = []
    for q in range(1, len(words) // least_periods + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                part = words[start : i + q]
                smaller = any(part[r:] == part[:-r] for r in range(1, q))
                if len(part) >= max(least_words, least_periods * q) and not smaller:
                    found.append((start, len(part), q))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


PERIODIC = st.tuples(st.lists(st.integers(0, 2), max_size=9), st.lists(st.integers(0, 3), min_size=1, max_size=12), st.integers(0, 60), st.lists(st.integers(0, 2), max_size=30))


@settings(max_examples=400, deadline=None)
@given(PERIODIC, st.sampled_from([(24, 3), (6, 3), (2, 2), (9, 4)]))
def test_runs_equal_those_of_all_periods(parts, least):
    head, period, size, tail = parts
    words = head + (period * 60)[:size] + tail
    expected = all_runs(words, *least)
    assert [tuple(run) for run in find_runs(np.array(words, np.int64), *least).tolist()] == expected
    runs, kept = text_runs([b"w%d" % w for w in words], *least)
    assert [tuple(run) for run in runs.tolist()] == expected
    dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
    assert kept == [b"w%d" % w for i, w in enumerate(words) if i not in dropped]


def test_column(spark):
    song = "row row row your boat\t" * 8
    texts = [None, "", " \n ", "no repeats here", "so " + song + "ends", "la " * 30, "A a " * 12, "x " * 200_000]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "runs int, text string")
    rows = {row[0]: row[1] for row in table.select("runs", periodic_runs("text")).collect()}
    assert [len(rows[i].runs) for i in range(8)] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert [rows[i].collapsed for i in range(8)] == ["", "", "", "no repeats here", "so row row row your boat ends", "la", "A a", "x"]
    assert tuple(rows[4].runs[0]) == (1, 40, 5)
    assert tuple(rows[7].runs[0]) == (0, 200_000, 1)
    assert table.limit(0).select(periodic_runs("text")).collect() == []


def test_one_period_is_no_run():
    with pytest.raises(ValueError, match="two periods"):
        periodic_runs("text", least_periods=1)
