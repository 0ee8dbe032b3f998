"""Language identification by word, for texts that may mix languages.

A word's scores come from its letters' trigrams, with a model counted over all labelled documents.
The script of a word leaves only the languages that are written in it. A Viterbi pass with a penalty
for switching then labels the spans of a text, and the language of most letters names the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabtext.llm.rows import read

#: First and last code points of scripts. Letters outside them are one more script.
SCRIPTS = (("latin", 0x41, 0x24F), ("greek", 0x370, 0x3FF), ("cyrillic", 0x400, 0x52F), ("hebrew", 0x590, 0x5FF),
           ("arabic", 0x600, 0x6FF), ("devanagari", 0x900, 0x97F), ("thai", 0xE00, 0xE7F), ("kana", 0x3040, 0x30FF),
           ("han", 0x4E00, 0x9FFF), ("hangul", 0xAC00, 0xD7AF))
BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
#: A language is written in the scripts that hold at least this share of its letters.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_scripts() -> np.ndarray:
    """For each code point below 2^18: 0 if it isn't a letter, else its script's number from 1 on."""
    table = np.array([chr(c).isalpha() if not 0xD800 <= c < 0xE000 else False for c in range(1 << 18)]).astype(np.uint8)
    table *= len(SCRIPTS) + 1
    for number, (_, first, last) in enumerate(SCRIPTS, 1):
        table[first:last + 1] = np.where(table[first:last + 1] > 0, number, 0)
    return table


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's letters, their trigrams' buckets and their scripts. Case doesn't count."""
    lower = (text or "").lower()
    if len(lower) != len(text or ""):  # a few capitals become two characters, which would shift places
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "replace"), np.uint32)
    scripts = letter_scripts()[np.minimum(codes, (1 << 18) - 1)]
    at = np.flatnonzero(scripts)
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = np.where(scripts > 0, codes, 0)
    mix = padded[at] * np.uint32(2654435761) + padded[at + 1] * np.uint32(2246822519) + padded[at + 2] * np.uint32(3266489917)
    return at, (mix ^ (mix >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(17), scripts[at]


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # log-probability by bucket and language
    written: np.ndarray  # 0 or a large penalty, by script and language

    def word_scores(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of a text's words, and each word's score in every language."""
        at, buckets, scripts = letters(text)
        if not len(at):
            return at, at, np.empty((0, len(self.languages)), np.float32)
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        scores = np.add.reduceat(self.trigrams[buckets], first, axis=0) + self.written[scripts[first]]
        return at[first], at[np.append(first[1:], len(at)) - 1] + 1, scores


def fit(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of all rows of (text, lang) by language. At most 32,779 counts for each
    language reach the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                _, buckets, scripts = letters(text)
                total = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 2, np.int64))
                total += np.bincount(np.concatenate([buckets, scripts.astype(np.uint32) + np.uint32(BUCKETS)]), minlength=len(total))
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": some, "n": total[some]})

    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = rows.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS) + 2, len(languages)))
    table[found["bucket"], [languages.index(x) for x in found["lang"]]] = found["n"]
    trigrams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    written = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    penalty = np.where(written | ~written.any(axis=1, keepdims=True), 0.0, -1e4)
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), penalty.astype(np.float32))


def best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best language of each word, for many texts at once: step t handles word t of all of them."""
    sizes = np.array([len(s) for s in scores])
    order = np.argsort(-sizes, kind="stable")
    first = np.concatenate([[0], np.cumsum(sizes)])[:-1][order]
    every, active = np.concatenate(scores), np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), "right")
    back, path = np.zeros(every.shape, np.int16), np.zeros(len(every), np.int16)
    total = every[first[:active[0]]]
    own = np.arange(every.shape[1], dtype=np.int16)
    last = np.zeros(len(sizes), np.int16)
    for t in range(1, len(active)):
        last[active[t]:len(total)] = total[active[t]:].argmax(axis=1)
        total = total[:active[t]]
        best = total.argmax(axis=1)
        switched = total[np.arange(len(total)), best][:, None] - penalty
        at = first[:active[t]] + t
        back[at] = np.where(total >= switched, own, best[:, None])
        total = np.maximum(total, switched) + every[at]
    last[:len(total)] = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = first[:active[t]] + t
        path[at] = last[:active[t]]
        last[:active[t]] = back[at, path[at]]
    return np.split(path, np.cumsum(sizes)[:-1])


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `lang_pred`, `score` (that language's share of the letters) and
    `spans`, the (start, end, lang) of each stretch in one language, in characters.

    Null texts and texts without letters are `und` with score 0 and no spans. Ties go to the language
    first in the alphabet. Repeated rows stay; nothing is shuffled.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [model.word_scores(text.as_py()) for text in batch["text"]]
            some = [i for i, (starts, _, _) in enumerate(words) if len(starts)] if model.languages else []
            paths = dict(zip(some, best_paths([words[i][2] for i in some], SWITCH_PENALTY))) if some else {}
            preds, shares, spans = [], [], []
            for i, (starts, ends, _) in enumerate(words):
                if i not in paths:
                    preds.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                sizes = np.bincount(paths[i], ends - starts, len(model.languages))
                preds.append(model.languages[sizes.argmax()])
                shares.append(sizes.max() / sizes.sum())
                cut = np.flatnonzero(np.diff(paths[i], prepend=-1))
                spans.append([(int(starts[a]), int(ends[b]), model.languages[paths[i][a]])
                              for a, b in zip(cut, np.append(cut[1:], len(starts)) - 1)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(preds, pa.string()), pa.array(shares, pa.float64()),
                 pa.array([[dict(zip(("start", "end", "lang"), s)) for s in row] for row in spans], pa.list_(span))],
                ["doc_id", "lang_pred", "score", "spans"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double, "
                                  "spans array<struct<start:int,end:int,lang:string>>")


def identify_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document, by a model of two thirds of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(documents.where(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
