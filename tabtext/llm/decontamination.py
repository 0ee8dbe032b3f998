"""Finding benchmark items in training documents, and removing them.

The items' n-grams of normalised words are hashed into a set that every executor holds. Each
document's word windows are looked up in it, and hits are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabtext.llm.rows import packed, read, unpacked, with_window_hashes

#: ASCII characters outside words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Windows in one broadcast set, of about 200 bytes each. Larger benchmarks are looked up in blocks.
BROADCAST_ROWS = 1_000_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normal_words(text: Column) -> Column:
    """Words with A to Z in lower case; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), BETWEEN), "")


def windows(df: DataFrame, size: int) -> DataFrame:
    """Add `grams`, the hashes of all windows of `size` words, to a table with `hashes`."""
    return with_window_hashes(df, "hashes", size, "grams")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(size, gram, gram_words, item_id) of every item's distinct windows; short items are one window."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    cut = items.select("item_id", size.alias("size"), F.explode(
        F.transform(starts, lambda i: F.slice("words", i, size))).alias("gram_words"))
    return cut.distinct()


def hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, n_words, at, size, item_id) of every occurrence of an item's window in a document, and
    one row with a null `at` for each document. `row` is what `documents` has there, text in `text`.
    """
    grams = item_windows(benchmark, window)
    sizes = {r["size"]: r["count"] for r in grams.groupBy("size").count().collect()}  # at most `window` rows
    words = documents.select("row", normal_words(F.col("text")).alias("words")).select(
        "row", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    first = documents.select("row", F.size(normal_words(F.col("text"))).alias("n_words"), F.lit(None).cast("int").alias("at"),
                             F.lit(None).cast("int").alias("size"), F.lit(None).cast("string").alias("item_id"))
    found = [first] if not sizes else []
    for size, count in sorted(sizes.items()):
        hashed = windows(grams.where(F.col("size") == size).withColumn(
            "hashes", F.transform("gram_words", lambda w: F.xxhash64(w))), size)
        keyed = hashed.select(F.get("grams", F.lit(0)).alias("gram"), "gram_words", "item_id")
        blocks = -(-count // BROADCAST_ROWS)
        for block in range(blocks):
            part = keyed.where(F.pmod("gram", F.lit(blocks)) == block) if blocks > 1 else keyed
            # The first element stands for the document itself, so that each keeps a row without another scan.
            mark = F.array(F.lit(None).cast("long")) if not found else F.array().cast("array<bigint>")
            each = windows(words, size).select("row", "words", F.posexplode(F.concat(mark, "grams")).alias("at", "gram"))
            met = each.join(F.broadcast(part), "gram", "left" if not found else "inner")
            at = F.col("at") if not found else F.col("at") + 1
            same = F.slice("words", F.greatest(at, F.lit(1)), size) == F.col("gram_words")
            found.append(met.where(same | (at == 0)).select(
                "row", F.size("words").alias("n_words"), F.when(at > 0, at).alias("at"),
                F.lit(size).alias("size"), F.col("item_id").cast("string").alias("item_id")))
    return reduce(DataFrame.unionByName, found)


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document id: `n_words`, `n_hit` (words inside a benchmark window) and `items`, the
    sorted ids of the items that occur.

    Null and empty texts have no words. Rows that repeat an id are counted as one document with the
    hits of all. An empty benchmark hits nothing. Only documents' ids and hits are shuffled.
    """
    named = documents.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    per_window = hits(named, benchmark, window)
    spans = F.array_sort(F.collect_set(F.when(F.col("at").isNotNull(), F.struct("at", "size"))))
    found = per_window.groupBy(F.col("row").alias("doc_id")).agg(
        F.max("n_words").cast("long").alias("n_words"), spans.alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("next")), lambda state, s: F.struct(
        (state["words"] + F.greatest(F.lit(0), s["at"] + s["size"] - F.greatest(state["next"], s["at"]))).alias("words"),
        F.greatest(state["next"], s["at"] + s["size"]).alias("next")))
    return found.select("doc_id", "n_words", covered["words"].cast("long").alias("n_hit"), "items")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """The documents, with all columns, in which no benchmark window occurs. Null ids are kept unless
    a document with a null id is hit."""
    hit = find_contamination(documents, benchmark, window, id_column, text_column).where("n_hit > 0")
    rows = packed(documents)
    return unpacked(rows.join(hit, rows["row"].getField(id_column).eqNullSafe(hit["doc_id"]), "left_anti"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report for every document how many of its words lie in benchmark items, and in which."""
    found = find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
