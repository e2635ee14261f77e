"""Quality rules as a ledger of failure bits, and policies applied to it.

`measure_texts` reads every text once and returns its measurements.
`record_failures` evaluates every rule once on them and stores one bit per
failed rule.  Policies are versioned sets of rules: applying one, or asking
what a rule adds to it, is a bitwise test on the stored ledger, with no second
look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import add_columns
from marketlens.llm.text_windows import byte_span_hashes, covered, find_words, mix, span_hashes, text_blocks, window_starts

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals",
]


@dataclass(frozen=True)
class Rule:
    """A named failure condition over the measurements.  Its place in RULES is its bit and must never change."""

    name: str
    fails: str


RULES = [
    Rule("few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words AND n_words > 0"),
    Rule("repeated_lines", "n_lines >= 5 AND 100 * n_dup_lines > 40 * n_lines"),
    Rule("capitals", "n_letters >= 40 AND 100 * n_capitals > 40 * n_letters"),
    Rule("long_words", "word_chars > 40 * n_words"),
]

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ["few_words", "repeated_passages"],
    "2024-07": ["few_words", "repeated_passages", "symbols", "repeated_lines", "capitals", "long_words"],
}


def _mask(byte_values: bytes | range) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(byte_values)] = True
    return table


_SYMBOL, _CAPITAL, _SMALL = _mask(SYMBOLS), _mask(range(65, 91)), _mask(range(97, 123))


def measure_column(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of every text in an Arrow column."""
    parts: dict[str, list[np.ndarray]] = {name: [np.zeros(0, dtype=np.int64)] for name in MEASURES}
    for block in text_blocks(column):
        data, n = block.data, block.n_rows
        words = find_words(block)
        in_word = covered(len(data), words.starts, words.ends)
        capitals = _CAPITAL[data]

        breaks = np.flatnonzero(data == 10)
        line_starts = np.concatenate((block.offsets[:-1], breaks + 1))
        line_ends = np.concatenate((block.offsets[1:], breaks))
        line_starts.sort()
        line_ends.sort()
        rows = np.concatenate((np.arange(n), block.row_of(breaks)))
        rows.sort()
        filled = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
        line_starts, line_ends, rows = line_starts[filled], line_ends[filled], rows[filled]
        lines = byte_span_hashes(data, line_starts, line_ends) + mix(rows + 1)
        first_lines = np.unique(lines, return_index=True)[1]
        n_lines = np.bincount(rows, minlength=n)

        hashes = byte_span_hashes(data, words.starts, words.ends)
        first, end, row = window_starts(words, REPEAT_WINDOW)
        keys = span_hashes(hashes, first, end) + mix(row + 1)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(keys), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        repeated = covered(len(hashes), first[again], end[again])
        repeat_sums = np.concatenate(([0], np.cumsum(repeated)))

        found = {
            "n_words": words.counts,
            "word_chars": block.per_row(in_word & ((data & 0xC0) != 0x80)),
            "n_symbols": block.per_row(_SYMBOL[data]),
            "n_lines": n_lines,
            "n_dup_lines": n_lines - np.bincount(rows[first_lines], minlength=n),
            "n_repeat_words": np.diff(repeat_sums[words.offsets]),
            "n_letters": block.per_row(capitals | _SMALL[data]),
            "n_capitals": block.per_row(capitals),
        }
        for name, values in found.items():
            parts[name].append(values)
    return {name: np.concatenate(values) for name, values in parts.items()}


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: the id and the measurements of its whole text.

    A null text counts as empty: all measurements are 0.  Repeated rows and
    null ids are kept as they are; other columns are not read.
    """

    def measure(inputs: list[pa.Array]) -> list[pa.Array]:
        return [pa.array(values, pa.int64()) for values in measure_column(inputs[0]).values()]

    text = F.col(text_col).cast("string")
    return add_columns(docs, [text], lambda: measure, dict.fromkeys(MEASURES, "long"), keep=[id_col])


def rule_bits(names: list[str]) -> int:
    """The bitmask of the named rules."""
    places = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in set(names))


def record_failures(measured: DataFrame) -> DataFrame:
    """Add `failures`, one bit for each rule that the row's measurements fail."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total)


def fails_policy(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(rule_bits(POLICIES[policy])).cast("long")) != 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    The latter come back if the rule is dropped.  The ledger is first reduced
    to one row per combination of failures, so the cost does not depend on how
    many documents share one.
    """
    bits = rule_bits(POLICIES[policy])
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bits([r])).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    held = F.col("failures").bitwiseAND(F.lit(bits).cast("long"))
    return (
        ledger.groupBy(held.alias("held")).agg(F.count(F.lit(1)).alias("docs"))
        .select("held", "docs", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("held").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("held") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("failed_alone"),
        )
    )
