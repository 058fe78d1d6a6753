"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule evaluated once; the ledger stores the
measurements and one bit per failed rule.  A policy is a named set of rules, so trying
another policy, or asking what each rule removes, reads the bits and never the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clinarc.llm.wordhash import BLANKS, LINE_FEED, hash_words, text_blocks, windows

#: Words in a window that counts as a repetition.
REPEAT_WINDOW = 5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rules in bit order: name and the condition, over the measures, under which a text fails.
RULES = (
    ("too_few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    ("mostly_upper_case", "2 * n_upper > word_chars"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

#: Policies by version: the rules that remove a text.
POLICIES = {
    1: ("too_few_words", "repeated_words"),
    2: ("too_few_words", "repeated_words", "symbol_heavy", "mostly_upper_case"),
}


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measure_text(text: pa.Array) -> pa.Array:
    """Counts over each whole text; all 0 for null.

    word_chars: code points in blank-separated words.  n_upper: A-Z.  n_lines: lines with a
    word; n_dup_lines: those equal to an earlier line.  n_repeat_words: words inside a
    five-word window that occurs at least twice in the text.
    """
    out = np.zeros((len(MEASURES), len(text)), np.int64)
    for row, data, bounds in text_blocks(text):
        rows = slice(row, row + len(bounds) - 1)
        blank = BLANKS[data]
        code_point = (data & 0xC0) != 0x80
        for at, mask in ((1, ~blank & code_point), (2, SYMBOLS[data]), (3, (data >= 0x41) & (data <= 0x5A))):
            seen = np.append(0, np.cumsum(mask))
            out[at, rows] = seen[bounds[1:]] - seen[bounds[:-1]]
        words, starts = hash_words(data, BLANKS, bounds[:-1], lower=False)
        lines, line_starts = hash_words(data, LINE_FEED, bounds[:-1], lower=False)
        # A line has a word if a word starts in it.
        line_ends = np.append(line_starts[1:], len(data))
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        lines, line_starts = lines[filled], line_starts[filled]
        word_cuts, line_cuts = np.searchsorted(starts, bounds), np.searchsorted(line_starts, bounds)
        out[0, rows], out[4, rows] = np.diff(word_cuts), np.diff(line_cuts)
        for i in range(len(bounds) - 1):
            own = lines[line_cuts[i] : line_cuts[i + 1]]
            if len(own) > 1:
                out[5, row + i] = len(own) - len(np.unique(own))
            if word_cuts[i + 1] - word_cuts[i] > REPEAT_WINDOW:
                out[6, row + i] = _repeated_words(words[word_cuts[i] : word_cuts[i + 1]])
    return pa.StructArray.from_arrays([pa.array(column) for column in out], names=list(MEASURES))


def _repeated_words(words: np.ndarray) -> int:
    found = windows(words, REPEAT_WINDOW)
    order = np.argsort(found, kind="stable")
    same = found[order[1:]] == found[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(found) + 1, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WINDOW, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its measures and ``failures``, one bit per rule of RULES.

    All other columns stay; those named like a measure are replaced.  Null and empty texts
    fail too_few_words.
    """
    measured = docs.drop(*MEASURES, "failures").withColumn("_measures", measure_text(text)).drop(text)
    measured = measured.select("*", "_measures.*").drop("_measures")
    bits = " | ".join(f"IF({condition}, {1 << bit}, 0)" for bit, (_, condition) in enumerate(RULES))
    return measured.withColumn("failures", F.expr(bits))


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy enforces."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(name) for name in POLICIES[version])


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """Add kept: whether a row passes all rules of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(policy_mask(version)) == 0)


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: rows it fails, and rows only it removes.

    Rows are first counted by their failure bits, so at most one row per combination is
    compared with the rules.
    """
    mask = policy_mask(version)
    counts = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).count()
    rules = ", ".join(f"named_struct('rule', '{name}', 'bit', {1 << i})" for i, (name, _) in enumerate(RULES) if mask >> i & 1)
    return (
        counts.select("bits", "count", F.expr(f"inline(array({rules}))"))
        .groupBy("rule")
        .agg(
            F.sum(F.expr("IF(bits & bit != 0, count, 0)")).alias("failed"),
            F.sum(F.expr("IF(bits = bit, count, 0)")).alias("removed_alone"),
        )
    )
