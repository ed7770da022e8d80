"""Quality rules kept as a ledger of failure bits.

Each document is measured once and every rule is evaluated once; the ledger
keeps the measurements and one bit per failed rule. A policy is a versioned set
of rules. Applying another policy, or asking what a rule costs, only needs the
stored bits, never the texts.

Null text counts as text without words. Each input row gives one ledger row.
"""

from __future__ import annotations

import string
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotpulse.llm.common import utf8

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
LETTERS = string.ascii_letters.encode()
WINDOW = 8  # words
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words", "n_letters", "n_capitals")

# Each rule's failure as an expression over the measurements. A rule keeps its
# place for good, since stored ledgers refer to it; new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "few_letter_words": "10 * n_letter_words < 6 * n_words",
    "capitals": "2 * n_capitals > n_letters",
}
BASE = ("few_words", "repeated_windows")
POLICIES = {"base-1": BASE, "full-1": tuple(RULES)}


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip())
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    windows = [joined[a : b - 1] for a, b in zip([0, *ends], ends[WINDOW - 1 :])]
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, upto = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + WINDOW - max(i, upto)
                upto = i + WINDOW
    return (
        len(words),
        len(joined.decode("utf-8", "replace")) - max(len(words) - 1, 0),
        len(text) - len(text.translate(None, SYMBOLS)),
        sum(lines.values()) - len(lines),
        repeated,
        sum(lines.values()),
        sum(1 for w in words if not w.isascii() or w.lower() != w.upper()),
        len(text) - len(text.translate(None, LETTERS)),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def _measure_all(texts: pa.Array) -> pa.Array:
    rows = [measure(x.as_py()) for x in texts]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(MEASURES))], MEASURES)


def with_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), every measurement, and ``failed_rules``, bit n set if rule n failed."""
    # Declared nondeterministic so that a text is measured once, however many expressions use the result.
    measures = F.arrow_udf(_measure_all, ", ".join(f"{m} long" for m in MEASURES)).asNondeterministic()
    measured = docs.select(F.struct(*docs.columns).alias("row"), measures(utf8(text_column)).alias("measured")).select("row", "measured.*")
    bits = F.lit(0).cast("long")
    for n, rule in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(rule), 1 << n).otherwise(0)
    return measured.withColumn("failed_rules", bits)


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, every measurement, and ``failed_rules`` for each document."""
    return with_ledger(docs.select(id_column, text_column), text_column).select(f"row.{id_column}", *MEASURES, "failed_rules")


def policy_bits(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes all rules of a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """``rule, failed, failed_alone`` for each rule of a policy.

    ``failed_alone`` counts the documents that dropping the rule would bring
    back. The ledger is first summed per combination of bits, at most one row
    for each combination that occurs.
    """
    combined = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_bits(policy))).alias("bits")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = combined.select("bits", "n", F.inline(rules))
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("failed"), F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"))
