"""Quality rules as a ledger of failure bits, built with Spark's own functions alone.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one number whose bits say which rules failed. A policy is a
versioned choice of rules, so a new policy, or the question what a rule costs,
needs no second look at the texts: it is a bitwise test of the ledger.

A word is a run of characters other than ASCII white space. Windows of three
words that occur again in a text are found by sorting their hashes, with the
window's position in the lower bits, and comparing neighbours.

Defined results: null and empty texts have no words and fail ``few_words``;
texts of any length are measured whole, each in one row of its own, so repeated
rows and ids do not affect each other; an empty table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

#: Failure conditions over the measurements, in the order of their bits. Add new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
}
BIT = {name: 1 << k for k, name in enumerate(RULES)}

#: Rules that each policy version applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "2024.1": tuple(RULES),
}
CURRENT_POLICY = "2024.1"


def policy_mask(policy: str) -> int:
    return sum(BIT[name] for name in POLICIES[policy])


def _same_window(a: Column, b: Column) -> Column:
    """Whether two marked window hashes belong to windows of the same words."""
    place_bits, words = F.col("place_bits"), F.col("words")
    low = F.call_function("shiftleft", F.lit(1).cast("long"), place_bits) - 1
    same = F.call_function("shiftright", a, place_bits) == F.call_function("shiftright", b, place_bits)
    for k in range(WINDOW):
        same &= F.get(words, (a.bitwiseAND(low) + k).cast("int")) == F.get(words, (b.bitwiseAND(low) + k).cast("int"))
    return F.coalesce(same, F.lit(False))


def measure(texts: DataFrame) -> DataFrame:
    """Add the measurements to a frame of (document, text); ``document`` passes through."""
    bare = F.trim(F.col("text"), F.lit(SPACE))
    split = texts.select(
        "document", F.coalesce("text", F.lit("")).alias("text")).select(
        "document", "text",
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "").alias("lines"))
    marked = split.select(
        "document", "text", "words", "lines", F.length(F.bin(F.size("words"))).alias("place_bits")).withColumn(
        "windows", F.sort_array(F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.call_function("shiftleft", F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))),
                                      F.col("place_bits")).bitwiseOR(i.cast("long"))))
            .otherwise(F.array().cast("array<bigint>"))))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place_bits")) - 1
    repeated = marked.withColumn("repeated", F.filter(
        "windows", lambda x, i: _same_window(x, F.get("windows", i + 1)) | _same_window(x, F.get("windows", i - 1))))
    covered = F.flatten(F.transform("repeated", lambda x: F.array(*(x.bitwiseAND(low) + k for k in range(WINDOW)))))
    return repeated.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"))


def build_ledger(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """One row for each document: ``document`` (all its columns), the measurements, ``failed_rules`` and ``task``."""
    texts = documents.select(F.struct("*").alias("document"), F.col(text_column).alias("text"))
    failed = sum((F.when(F.expr(rule), F.lit(BIT[name])).otherwise(F.lit(0)) for name, rule in RULES.items()),
                 F.lit(0)).cast("long")
    return measure(texts).withColumns({"failed_rules": failed, "task": F.spark_partition_id()})


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame) -> DataFrame:
    """For each policy and rule: documents that fail the rule, and those that the policy would keep without it."""
    counts = [F.struct(F.lit(policy).alias("policy"), F.lit(name).alias("rule"),
                       F.count_if(F.col("failed_rules").bitwiseAND(F.lit(BIT[name])) != 0).alias("n_failed"),
                       F.count_if(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == BIT[name])
                       .alias("n_failed_alone"))
              for policy, names in POLICIES.items() for name in names]
    return ledger.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def keep_passing(documents: DataFrame, policy: str = CURRENT_POLICY, text_column: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    # The task number is never negative. Asking for it keeps the optimiser from moving the filter below the
    # measurements, where it would work them out again for every rule and word.
    return build_ledger(documents, text_column).where(passes(policy) & (F.col("task") >= 0)).select("document.*")
