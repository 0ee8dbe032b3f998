"""Column expressions for free text: lower-casing, joining fields, tokenizing, stop words."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cut text at runs of characters that are not ASCII letters, digits or underscore
# (Java's default \W). Accented and non-Latin letters therefore act as separators.
NON_WORD_PATTERN = r"\W+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_lower(*cols: str | Column, sep: str = " ") -> Column:
    """Lower-case each column and join them with `sep`; NULL if any input is NULL.

    Nothing is trimmed or collapsed. This is SQL `||` semantics, not ``concat_ws``,
    which would skip NULL fields instead of voiding the whole value.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.lower(_col(c)))
    return F.concat(*parts)


def tokenize(c: str | Column, pattern: str = NON_WORD_PATTERN) -> Column:
    """Lower-case and split at `pattern`, dropping empty pieces; NULL text gives []."""
    pieces = F.split(F.lower(_col(c)), pattern)
    return F.coalesce(F.filter(pieces, lambda t: t != F.lit("")), F.array().cast("array<string>"))


@lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """The default English stop list of Spark ML's StopWordsRemover (181 words).

    Read from the list Spark ML ships, so it is exactly the one its remover uses; no
    running Spark context is needed.
    """
    import glob
    import os
    import zipfile

    import pyspark

    pattern = os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar")
    for jar in sorted(glob.glob(pattern)):
        with zipfile.ZipFile(jar) as z:
            text = z.read("org/apache/spark/ml/feature/stopwords/english.txt").decode("utf-8")
        return tuple(w for w in text.split() if w)
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: str | Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop tokens found, ignoring case, in the stop list; order and repeats are kept."""
    words = [w.lower() for w in (stop_words or english_stop_words())]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))
