"""Quality rules as a ledger: each document's measurements and one failure bit for each rule.

Rules are evaluated once and stored. Policies, which are versioned sets of rules, are then
applied to the stored bits, and ablations (what one rule alone removes) are counted from them,
without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabtext.llm.rows import (
    count_of, packed, read, settled, shifted_pairs, unpacked, white_space_words, with_window_hashes)

SYMBOLS = "[#*$%&|<>]"
#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]"

#: Rule names in the order of their bits. A rule fails where its condition on the measurements holds.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "exclamations": lambda m: 5 * m["n_exclamations"] > m["n_words"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
    # The same four for all scripts: in those without spaces, two characters count as a word.
    "little_text": lambda m: 2 * m["n_words"] + m["n_unspaced"] < 100,
    "symbols_in_text": lambda m: 20 * m["n_symbols"] > 2 * m["n_words"] + m["n_unspaced"],
    "exclamations_in_text": lambda m: 10 * m["n_exclamations"] > 2 * m["n_words"] + m["n_unspaced"],
    "long_spaced_words": lambda m: m["word_chars"] - m["n_unspaced"] > 25 * m["n_words"],
}

#: The rules of each policy version. Published versions stay as they are; a change is a new version.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "2025-1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "exclamations"),
    "2025-2": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "exclamations", "long_words"),
    "2026-1": ("little_text", "repeated_phrases", "symbols_in_text", "repeated_lines", "exclamations_in_text",
               "long_spaced_words"),
}
CURRENT_POLICY = "2026-1"

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations",
                "n_unspaced")


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def with_repeated_words(df: DataFrame, runs: str, width: int, name: str) -> DataFrame:
    """Add how many words lie in a run of `width` words that occurs twice or more in its text.

    `runs` has a hash for each run, by position. Equal runs meet by sorting: first plain integers
    that hold the leading bits of the hash and, below them, the position; then, among the positions
    found so, the whole hashes.
    """
    mask, bits = F.col("mask"), F.col("bits")
    ordered, equal_runs = F.col("ordered"), F.col("equal_runs")
    both = lambda a, b: F.call_function("shiftleft", F.bitwise_not(a).bitwiseAND(mask), bits).bitwiseOR(
        F.bitwise_not(b).bitwiseAND(mask))
    apart = lambda pairs: F.sort_array(F.array_distinct(F.flatten(pairs)))
    steps = {
        "bits": F.length(F.bin(F.size(runs))),
        "mask": F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1,
        "ordered": F.sort_array(F.transform(runs, lambda h, i: h.bitwiseOR(mask).bitwiseXOR(i.cast("long")))),
        # Both positions of equal neighbours in one integer: sets of integers are fast to reduce.
        "met": F.array_remove(F.array_distinct(shifted_pairs(ordered, 1, lambda a, b: F.when(
            a.bitwiseOR(mask) == b.bitwiseOR(mask), both(a, b)).otherwise(-1))), -1),
        "at": apart(F.transform("met", lambda m: F.array(
            F.call_function("shiftright", m, bits), m.bitwiseAND(mask)))),
        "equal_runs": F.sort_array(F.transform("at", lambda i: F.struct(
            F.get(F.col(runs), i.cast("int")).alias("run"), i.alias("at")))),
        "found": apart(F.filter(shifted_pairs(equal_runs, 1, lambda a, b: F.when(
            a["run"] == b["run"], F.array(a["at"], b["at"]))), lambda pair: pair.isNotNull())),
    }
    for step, value in steps.items():
        df = df.withColumn(step, value)
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-width).cast("long").alias("last"))
    covered = F.aggregate("found", start, lambda state, i: F.struct(
        (state["words"] + F.least(F.lit(width).cast("long"), i - state["last"])).alias("words"), i.alias("last")))
    return df.withColumn(name, covered["words"]).drop(*steps)


def ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and `failures`, the bits of the failed rules.

    A null or empty text has no words and fails `few_words`. Repeated rows each get their row;
    other columns of the input don't matter. Nothing is shuffled.
    """
    return measured(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))).drop("text")


def measured(df: DataFrame) -> DataFrame:
    """Add the measurements and `failures` to a table whose text is in `text`."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = df.select(
        *df.columns, white_space_words(F.col("text")).alias("words"), lines.alias("lines"),
        count_of(text, SYMBOLS).alias("n_symbols"), count_of(text, "!").alias("n_exclamations"),
        F.when(F.octet_length(text) > F.length(text), count_of(text, UNSPACED)).otherwise(0).alias("n_unspaced"))
    counted = words.select(
        *df.columns, "n_symbols", "n_exclamations", "n_unspaced",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").cast("long").alias("n_words"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    runs = with_window_hashes(counted, "hashes", 3, "runs").drop("hashes")
    found = with_repeated_words(runs, "runs", 3, "n_repeat_words").drop("runs")
    measurements = {name: F.col(name) for name in MEASUREMENTS}
    failures = F.lit(0).cast("long")
    for bit, failed in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(failed(measurements), F.lit(1 << bit)).otherwise(0).cast("long"))
    return found.withColumn("failures", failures)


def passes(failures: Column, policy: str = CURRENT_POLICY) -> Column:
    """Whether a document with these failure bits passes a policy."""
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def keep_good(documents: DataFrame, policy: str = CURRENT_POLICY, text_column: str = "text") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    df = packed(documents).withColumn("text", F.col("row").getField(text_column))
    judged = measured(df).select("row", settled(F.col("failures")).alias("failures"))
    return unpacked(judged.where(passes(F.col("failures"), policy)))


def ablation(rules_ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that only it rejects.

    The ledger is first counted by its bits, so only as many rows as there are combinations of
    failed rules are shuffled. An empty ledger gives no rows.
    """
    mask = policy_mask(policy)
    counts = rules_ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failures")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, rule in enumerate(RULES) if mask >> bit & 1])
    each = counts.select("failures", "count", F.explode(rules).alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the base rules and the current policy, with the measurements behind the verdict."""
    base_failed = ~passes(F.col("failures"), "base")
    return ledger(read(spark, folder, "documents")).select(
        "doc_id", *MEASUREMENTS[:5], base_failed.alias("base_failed"), (~base_failed & passes(F.col("failures"))).alias("kept"),
        *MEASUREMENTS[5:], "failures")
