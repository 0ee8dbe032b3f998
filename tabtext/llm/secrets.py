"""Finding and masking secrets: known formats, and high-entropy strings of any format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabtext.llm.rows import packed, read, settled, unpacked

ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
#: Kind, pattern, the group whose length counts, and its least length, in the order of equal starts.
FORMATS = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
#: A quick test for each format: a text that fails it has no match that is long enough.
HINTS = {"assign": "(?i)(?:passw|secret|token|api_?key)", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}

#: Characters that no secret holds, and single spaces that aren't beside the sign of an assignment.
CUT = r"(?:[^A-Za-z0-9+/_.=:\"'\x20-]|(?<![:=\x20])\x20(?![:=\x20]))"
#: Pieces of a text: each ends at the first place to cut after so many characters.
PIECES = rf"(?s).{{2000,}}?(?:{CUT}|\z)|.+\z"

CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
SPANS = "array<struct<start:int,end:int>>"
#: Character classes, narrowest first, with the bits per character from which a window is suspicious.
#: Letters in mixed case have a capital that fewer than two small ones follow; else they are joined words.
CLASSES = (("[0-9]+", 9.0), ("[0-9a-fA-F]+", 3.3), ("(?=.*[0-9])[A-Z0-9]+", 3.6), ("(?=.*[0-9])[a-z0-9]+", 3.4),
           ("(?=.*[a-z])(?=.*[A-Z][a-z]?(?:[A-Z]|$))[A-Za-z]+", 3.6), ("(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+", 3.8))
#: A stretch between separators. It's measured by itself too, as its class can be narrower than the whole string's.
PART = "[A-Za-z0-9]{20,}"
#: Harmless whole strings that look random: identifiers and published checksums.
ALLOWED = (r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|sha1-([0-9a-f]{40}|[a-z0-9+/]{27}=)"
           r"|sha256-([0-9a-f]{64}|[a-z0-9+/]{43}=)|sha512-([0-9a-f]{128}|[a-z0-9+/]{86}==)")
#: Words that mark a made-up value, if they stand alone between separators. Windows don't reach across them.
PLACEHOLDER = "(?i)(?<![a-z0-9])(?:example|sample|placeholder|test|x{4,})(?![a-z0-9])"
#: Parts of paths and names: numbers, joined words such as FileSystem2 and IMG20190812, and very short parts.
PLAIN = r"(?<![A-Za-z0-9])(?:[0-9]++|(?:[A-Z]*+[a-z]{2,}+)*+[A-Z]*+[0-9]{0,8}+|[A-Za-z0-9]{1,3})(?![A-Za-z0-9])"


def matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """(start, end) of each match whose group is long enough, in characters, end exclusive.

    Spark gives the matches and the texts between them; their lengths add up to the positions.
    """
    between = F.split(text, pattern)
    whole, counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(
        text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(F.slice(between, 1, F.size(whole)), F.arrays_zip(whole.alias("whole"), counted.alias("counted")),
                       lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"),
                                               (F.length(m["counted"]) >= least).alias("kept")))
    none = F.array().cast(SPANS)
    return F.aggregate(
        sizes, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda state, m: F.struct(
            (state["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(m["kept"], F.concat(state["spans"], F.array(F.struct(
                (state["at"] + m["gap"]).alias("start"), (state["at"] + m["gap"] + m["size"]).alias("end")))))
            .otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])


def tagged(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def highest_entropy(candidate: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a string.

    The window's character counts are kept while it slides: one character enters and one leaves,
    and only their terms of the sum over c * log2(c) change.
    """
    term = lambda count: F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def highest(known):
        letters, symbols = known["letters"], known["symbols"]

        def step(state, i):
            entering = F.array_position(symbols, F.get(letters, i - 1))
            leaving = F.when(i > WINDOW, F.array_position(symbols, F.get(letters, i - WINDOW - 1))).otherwise(0)
            moved = F.when(entering == leaving, state["counts"]).otherwise(F.transform(
                state["counts"], lambda c, k: c + (k + 1 == entering).cast("int") - (k + 1 == leaving).cast("int")))
            more, less = F.get(state["counts"], (entering - 1).cast("int")), F.get(state["counts"], (leaving - 1).cast("int"))
            change = F.when(entering == leaving, 0.0).otherwise(
                term(more + 1) - term(more) + F.coalesce(term(less - 1) - term(less), F.lit(0.0)))
            total = state["total"] + change
            return F.struct(moved.alias("counts"), total.alias("total"), F.when(i >= WINDOW, F.least(
                state["least"], total)).otherwise(state["least"]).alias("least"))

        start = F.struct(F.transform(symbols, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(1e9).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(letters)), start, step,
                           lambda state: F.log2(F.lit(float(WINDOW))) - state["least"] / WINDOW)

    # As an element of an array the letters are split once, not again for each window.
    letters = F.transform(F.array(F.split(candidate, "")), lambda x: F.struct(
        x.alias("letters"), F.array_distinct(x).alias("symbols")))
    return F.get(F.transform(letters, highest), F.lit(0))


def suspicious(candidate: Column) -> Column:
    """Whether some window of a string, between placeholder words, is too random for its character class.

    It must be so without the string's plain parts too: joined words and numbers, as in paths, look random together.
    """
    def random(stretch):
        limit = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            limit = F.when(stretch.rlike(f"^(?:{pattern})$"), F.lit(bits)).otherwise(limit)
        return F.when((F.length(stretch) < WINDOW) | limit.isNull(), False).otherwise(highest_entropy(stretch) >= limit)

    bare = lambda stretch: F.regexp_replace(stretch, f"{PLAIN}|[+/_=-]", "")
    return F.exists(F.split(candidate, PLACEHOLDER), lambda stretch: F.forall(F.array(stretch, bare(stretch)), random))


def with_field(df: DataFrame, name: str, value: Callable[[Column], Column]) -> DataFrame:
    """Add a field to each struct of the array `pieces`, computed from its other fields."""
    known = df.schema["pieces"].dataType.elementType.names
    return df.withColumn("pieces", settled(F.transform("pieces", lambda p: F.struct(
        *[p[n].alias(n) for n in known], value(p).alias(name)))))


def with_secrets(df: DataFrame) -> DataFrame:
    """Add `pieces`, the text in `text` cut where no secret can be: structs with the piece's `text`, its secrets
    of known formats, `base`, and all of them, `spans`, both arrays of (start, order, end, kind).

    Finding a character by its number takes a walk from the start of its string, so the work for a
    long text with many secrets stays in proportion to its length only if each is looked up in a short piece.
    """
    cut = lambda p, s: F.substring(p["text"], s["start"] + 1, s["end"] - s["start"])
    allowed = lambda p, s: cut(p, s).rlike(f"^(?:{ALLOWED})$")
    strings = lambda p, pattern: F.when(p["text"].rlike(pattern), matches(p["text"], pattern, 0, WINDOW)).otherwise(
        F.array().cast(SPANS))
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECES), F.lit(0))
    df = df.withColumn("pieces", settled(F.transform(pieces, lambda text: F.struct(text.alias("text")))))

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    df = with_field(df, "base", lambda p: F.array_sort(F.concat(*[
        F.when(p["text"].rlike(HINTS[kind]), tagged(matches(p["text"], pattern, group, least), order, kind)).otherwise(none)
        for order, (kind, pattern, group, least) in enumerate(FORMATS)])))
    # How far the known formats, in the order of their starts, cover a string without a gap.
    covered = lambda p, s: F.aggregate(p["base"], s["start"], lambda at, b: F.when(b["start"] <= at, F.greatest(
        at, b["end"])).otherwise(at)) >= s["end"]
    # Whole strings with their separators come first. Each is judged once, unless known formats cover it.
    df = with_field(df, "strings", lambda p: F.transform(F.filter(strings(p, CANDIDATE), lambda s: ~covered(p, s)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), (~allowed(p, s) & suspicious(cut(p, s))).alias("random"))))
    df = with_field(df, "others", lambda p: F.filter(
        p["strings"], lambda s: ~s["random"] & cut(p, s).rlike("[+/_=-]") & ~allowed(p, s)))
    df = with_field(df, "parts", lambda p: F.when(F.size(p["others"]) > 0, F.filter(strings(p, PART), lambda s: F.exists(
        p["others"], lambda w: (w["start"] <= s["start"]) & (s["end"] <= w["end"])) & ~covered(p, s) & suspicious(cut(p, s)))).otherwise(
        F.array().cast(SPANS)))
    whole = lambda p: F.transform(F.filter(p["strings"], lambda s: s["random"]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end")))
    return with_field(df, "spans", lambda p: F.array_sort(F.concat(
        p["base"], tagged(F.concat(whole(p), p["parts"]), len(FORMATS), "entropy"))))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its secrets: `base` has those of known formats, `spans` also the
    high-entropy strings that those don't cover in full. A null text is empty; repeated rows stay; nothing is shuffled."""
    df = with_secrets(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")))
    starts = F.aggregate("pieces", F.array(F.lit(0)), lambda starts, piece: F.concat(
        starts, F.array(F.element_at(starts, -1) + F.length(piece["text"]))), lambda starts: F.slice(starts, 1, F.size(starts) - 1))
    df = df.withColumn("starts", settled(F.when(F.exists("pieces", lambda p: F.size(p["spans"]) > 0), starts)))
    placed = lambda name: F.flatten(F.zip_with("pieces", "starts", lambda p, at: F.transform(p[name], lambda s: F.struct(
        (s["start"] + at).alias("start"), s["order"].alias("order"), (s["end"] + at).alias("end"), s["kind"].alias("kind")))))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return df.select("doc_id", *[settled(F.when(F.col("starts").isNull(), none).otherwise(placed(name))).alias(name)
                                 for name in ("base", "spans")])


def mask_secrets(documents: DataFrame, text_column: str = "text", length_column: str | None = None,
                 mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by a mask, and their length column, if named, renewed.

    Overlapping secrets get one mask. Texts without secrets, null ones included, stay as they are.
    """
    df = with_secrets(packed(documents).withColumn("text", F.col("row").getField(text_column)))

    def masked(piece):
        text, start = piece["text"], F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
        return F.when(F.size(piece["spans"]) == 0, text).otherwise(F.aggregate(piece["spans"], start, lambda state, s: F.struct(
            F.when(s["start"] < state["at"], state["text"]).otherwise(F.concat(
                state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask))).alias("text"),
            F.greatest(state["at"], s["end"]).alias("at")),
            lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))))

    df = df.withColumn("secret", settled(F.exists("pieces", lambda p: F.size(p["spans"]) > 0)))
    df = df.withColumn("masked", F.when(F.col("secret"), F.array_join(F.transform("pieces", masked), "")).otherwise(
        F.col("text")))
    renewed = {text_column: F.col("masked")}
    if length_column:
        renewed[length_column] = F.when(F.col("secret"), F.length("masked").cast("long")).otherwise(
            F.col("row").getField(length_column))
    return unpacked(df, **renewed)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of every document by kind and list where they are."""
    found = find_secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in FORMATS],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
