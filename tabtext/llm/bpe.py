"""Byte-pair encoding and decoding with a word-level tokenizer file.

A word's parts and the merge ranks of its adjacent pairs lie side by side in arrays. The pair of least
rank is merged, by deleting the boundary inside it and looking up its neighbours' ranks anew, until no
pair has a rank. Words of one length are rows of the same arrays: each step takes one boundary from
every row, so the arrays shrink together.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabtext.llm.rows import read

WORD_END = "</w>"
NO_RANK = 1 << 30
#: Longer words are merged through a heap, as scanning their ranks would take quadratic time.
SCANNED_LENGTH = 200
#: Encoded runs and words that a worker remembers between groups of texts, and the texts in a group.
REMEMBERED, GROUP = 400_000, 1000
#: White space as the tokenizer knows it: unlike str.split(), without the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """The encoder that a tokenizer file describes. Text is normalised to NFC and lower-cased, white
    space is dropped, and special tokens in a text keep their own ids."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        self.ids = tokenizer["model"]["vocab"] | {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.tokens[i] = token.encode()
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(tokenizer["model"]["merges"])}
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in tokenizer["added_tokens"]) + ")")
        self.letters = dict(enumerate(byte_letters()))
        pairs = sorted((self.ids[left] << 20 | self.ids[right], rank, self.ids[left + right])
                       for (left, right), rank in self.ranks.items())
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array(pairs, np.int64).T.copy()
        # The id of each byte, inside a word and at its end.
        self.byte_ids = np.array([[self.ids[letter + end] for letter in byte_letters()] for end in ("", WORD_END)], np.int64)
        self.pieces: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {"": b""}

    def pair_numbers(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each pair in the merge table, and its rank; NO_RANK if it isn't there."""
        keys = left << 20 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return at, np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge_words(self, words: list[str], length: int) -> list[bytes]:
        """Token ids of words that all have `length` bytes in UTF-8."""
        letters = np.frombuffer("".join(words).encode(), np.uint8).reshape(-1, length)
        parts = self.byte_ids[0][letters]
        parts[:, -1] = self.byte_ids[1][letters[:, -1]]
        ranks = self.pair_numbers(parts[:, :-1], parts[:, 1:])[1]
        rows, done = np.arange(len(words)), [b""] * len(words)
        while True:
            merging = ranks.min(axis=1) < NO_RANK if ranks.shape[1] else np.zeros(len(rows), bool)
            ended, size = parts[~merging].astype("<u4").tobytes(), 4 * parts.shape[1]
            for i, row in enumerate(rows[~merging].tolist()):
                done[row] = ended[i * size:i * size + size]
            rows, parts, ranks = rows[merging], parts[merging], ranks[merging]
            if not len(rows):
                break
            each, at = np.arange(len(rows)), ranks.argmin(axis=1)
            parts[each, at] = self.pair_ids[self.pair_numbers(parts[each, at], parts[each, at + 1])[0]]
            parts = parts[np.arange(parts.shape[1]) != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(rows), -1)
            for near, some in ((at - 1, at > 0), (at, at < ranks.shape[1])):
                one, i = each[some], near[some]
                ranks[one, i] = self.pair_numbers(parts[one, i], parts[one, i + 1])[1]
        return done

    def merged_by_heap(self, word: str) -> list[str]:
        """The parts of a long word: pairs wait in a heap, and outdated ones are skipped."""
        parts: list[str | None] = [*word[:-1], word[-1] + WORD_END]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, str, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i], parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(waiting, (self.ranks[pair], i, *pair))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            _, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def learn(self, runs: list[str]) -> None:
        """Encode runs without white space, all new words of a length at once."""
        text = "\n".join(runs)
        if not text.isascii():
            # Only the capital sigma has a lower case that depends on its neighbours.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        lower = text.lower().split("\n")
        cut = {run: PIECE.findall(run) for run in set(lower) if not run.isalpha()}
        by_length = defaultdict(list)
        for piece in (set(lower) - cut.keys()).union(*cut.values()) - self.pieces.keys():
            by_length[len(piece) if piece.isascii() else len(piece.encode())].append(piece)
        for length, pieces in by_length.items():
            if length > SCANNED_LENGTH:
                letters = [piece.encode().decode("latin-1").translate(self.letters) for piece in pieces]
                found = [np.array([self.ids[p] for p in self.merged_by_heap(w)], "<u4").tobytes() for w in letters]
            else:
                found = self.merge_words(pieces, length)
            self.pieces.update(zip(pieces, found))
        known = self.pieces.__getitem__
        self.runs.update(zip(runs, [b"".join(map(known, cut[run])) if run in cut else known(run) for run in lower]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of whole texts, as little-endian unsigned 32-bit integers; null is an empty text."""
        found = []
        for start in range(0, len(texts), GROUP):
            split = [[self.split_runs(part) if n % 2 == 0 else self.ids[part]
                      for n, part in enumerate(self.special.split(text or ""))] for text in texts[start:start + GROUP]]
            if len(self.runs) > REMEMBERED:
                self.runs = {"": b""}
            if len(self.pieces) > REMEMBERED:
                self.pieces = {}
            self.learn(list({run for parts in split for part in parts[::2] for run in part} - self.runs.keys()))
            known = self.runs.__getitem__
            found += [b"".join([b"".join(map(known, part)) if isinstance(part, list) else part.to_bytes(4, "little")
                                for part in parts]) for parts in split]
        return found

    @staticmethod
    def split_runs(text: str) -> list[str]:
        return re.split(f"[{SPACE}]+", text) if re.search("[\x1c-\x1f]", text) else text.split()

    def decode(self, ids: bytes | None) -> bytes:
        """The tokens of a sequence in UTF-8, joined by spaces, as the tokenizer file names no decoder."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordBpe:
    """One encoder for each worker process and tokenizer."""
    return WordBpe(definition)


def load_definition(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text, read where the job is planned and sent to the executors (under 2 MB)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(text: Column, definition: str) -> Column:
    """Token ids of a text column, as binary: four bytes for each token, little-endian."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(definition).encode(texts.tolist()))

    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """The text of a column of encoded token ids."""
    @F.pandas_udf("binary")
    def decode(sequences: pd.Series) -> pd.Series:
        return sequences.map(encoder(definition).decode)

    return decode(ids).cast("string")


def encode_documents(documents: DataFrame, definition: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: its id, the number of tokens and `token_ids`. Repeated rows stay; null
    and empty texts have no tokens; nothing is shuffled."""
    ids = documents.select(F.col(id_column).alias("doc_id"), encoded(F.col(text_column), definition).alias("token_ids"))
    return ids.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of both sides let tokenizers be compared."""
    definition = load_definition()
    tokens = encode_documents(read(spark, folder, "documents"), definition)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("token_ids"), definition), 256).alias("decoded_sha256"))
