"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by k-means over all vectors, in integers, so that the result is the same on
any cluster. For every chunk of vectors and every part, a tree of balls is built once and stored:

- anchors take the points nearest to them, each new anchor being the point farthest from its own;
- the anchors' balls are split further in the same way, and joined pairwise up to one root;
- every ball keeps its points' number, sum and radius.

In each round a ball inherits the entries that may own some of its points. Entries too far from it are
struck off; when one is left it owns the ball, whose sum and number are added without touching a point.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabtext.llm.ngram_join import small_or_whole
from tabtext.llm.rows import read, stored

PARTS, SCALE = 8, 4096
#: Vectors in one row of the stored trees, and points in a ball that isn't split.
CHUNK, LEAF = 4096, 12
#: The arrays of a chunk's trees. Points lie part by part in the order of their tree; balls name their
#: first point, how many they hold, and the balls that they were joined from or split into.
ARRAYS = {"points": "<i4", "place": "<u2", "total": "<i8", "radius": "<f8", "first": "<i4", "count": "<i4",
          "left": "<i4", "right": "<i4", "part": "i1"}


def length(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", differences, differences))


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as integers, one in a row, filled up to `width` with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    numbers = np.zeros((len(vectors), width))
    numbers[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    largest = math.isqrt((1 << 59) // width) // 2  # squared distances must fit into 64 bits
    return np.clip(np.floor(numbers * SCALE), -largest, largest).astype(np.int64)


def anchored(points: np.ndarray) -> np.ndarray:
    """The number of each point's anchor, of about as many anchors as points in a ball."""
    anchors, owner, distance = [0], np.zeros(len(points), int), length(points - points[0])
    while len(anchors) ** 2 < len(points):
        new = int(distance.argmax())
        if distance[new] == 0:
            break
        # By the triangle inequality the other points are nearer to their own anchor.
        apart = length(points[anchors] - points[new])
        near = np.flatnonzero(2 * distance > apart[owner])
        closer = length(points[near] - points[new])
        stolen = closer < distance[near]
        owner[near[stolen]], distance[near[stolen]] = len(anchors), closer[stolen]
        anchors.append(new)
    return owner


class Tree:
    """The balls over the points of one part of a chunk."""

    def __init__(self, points: np.ndarray):
        self.points, self.balls, self.members = points.astype(float), [], {}
        root = self.grow(np.arange(len(points)))
        first, place = np.zeros(len(self.balls), int), np.zeros(len(points), int)
        for ball in range(root, -1, -1):  # a ball comes after those in it
            _, count, _, _, left, right = self.balls[ball]
            if left < 0:
                place[first[ball]:first[ball] + count] = self.members[ball]
            else:
                first[left], first[right] = first[ball], first[ball] + self.balls[left][1]
        total, count, _, radius, left, right = map(np.array, zip(*self.balls))
        self.arrays = {"points": points[place], "place": place, "total": total, "radius": radius, "first": first,
                       "count": count, "left": left, "right": right}

    def add(self, total: np.ndarray, count: int, radius_from, left: int = -1, right: int = -1) -> int:
        centre = total / count
        self.balls.append((total, count, centre, radius_from(centre), left, right))
        return len(self.balls) - 1

    def grow(self, members: np.ndarray) -> int:
        """Add the balls over some points; return the number of the one that holds them all."""
        points = self.points[members]
        owner = anchored(points) if len(members) > LEAF else np.zeros(len(members), int)
        if not owner.any():
            ball = self.add(points.sum(axis=0), len(members), lambda centre: length(points - centre).max())
            self.members[ball] = members
            return ball
        by_owner = np.argsort(owner, kind="stable")
        groups = np.split(members[by_owner], np.flatnonzero(np.diff(owner[by_owner])) + 1)
        return self.joined([self.grow(group) for group in groups])

    def joined(self, balls: list[int]) -> int:
        """Join the two balls that fit into the smallest one, until one is left."""
        centres, radii = (np.array([self.balls[b][i] for b in balls]) for i in (2, 3))
        size = length(centres[:, None] - centres) + radii[:, None] + radii
        np.fill_diagonal(size, np.inf)
        for _ in range(len(balls) - 1):
            i, j = divmod(int(size.argmin()), len(balls))
            one, other = self.balls[balls[i]], self.balls[balls[j]]
            balls[i] = self.add(one[0] + other[0], one[1] + other[1], lambda centre: max(
                length(one[2] - centre) + one[3], length(other[2] - centre) + other[3]), balls[i], balls[j])
            centres[i], radii[i] = self.balls[balls[i]][2:4]
            size[j], size[:, j] = np.inf, np.inf
            row = np.where(np.isinf(size[i]), np.inf, length(centres - centres[i]) + radii + radii[i])
            size[i], size[:, i] = row, row
        return balls[i]


def forest(numbers: np.ndarray) -> dict[str, bytes]:
    """The trees of all parts of a chunk of vectors, as the bytes of their arrays."""
    found: dict[str, list] = {name: [] for name in ARRAYS}
    balls = 0
    for part, points in enumerate(np.split(numbers, PARTS, axis=1)):
        arrays = Tree(points).arrays
        n = len(arrays["count"])
        arrays["first"] = arrays["first"] + part * len(numbers)
        for side in ("left", "right"):
            arrays[side] = np.where(arrays[side] < 0, -1, arrays[side] + balls)
        arrays["part"] = np.full(n, part)
        for name, values in arrays.items():
            found[name].append(values.ravel())
        balls += n
    return {name: np.concatenate(found[name]).astype(kind).tobytes() for name, kind in ARRAYS.items()}


class Forest:
    """The stored trees of one chunk."""

    def __init__(self, row: dict[str, bytes], width: int):
        for name, kind in ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.points = self.points.reshape(-1, width).astype(np.int64)
        self.total = self.total.reshape(-1, width)
        self.size = len(self.points) // PARTS
        self.roots = np.flatnonzero(self.count == self.size)  # one in each part

    def owned(self, books: np.ndarray) -> tuple[tuple, tuple]:
        """(balls, entries) of the balls whose points all have one nearest entry, and (points, entries) of
        the other points. Of equally near entries the first counts."""
        balls, left = self.roots, np.zeros(books.shape[:2], bool)
        for part, book in enumerate(books):  # an entry equal to an earlier one owns nothing
            left[part, np.unique(book, axis=0, return_index=True)[1]] = True
        whole, single = [], []
        while len(balls):
            distance = length((self.total[balls] / self.count[balls, None])[:, None] - books[self.part[balls]])
            nearest = np.where(left, distance, np.inf).min(axis=1, keepdims=True)
            # Slightly more than the exact bound, for rounding: a doubtful entry stays.
            left = left & (distance <= (nearest + 2 * self.radius[balls, None]) * (1 + 1e-9) + 1e-6)
            one, leaf = left.sum(axis=1) == 1, self.left[balls] < 0
            whole.append((balls[one], left[one].argmax(axis=1)))
            at = np.flatnonzero(leaf & ~one)
            counts = self.count[balls[at]]
            each = np.repeat(at, counts)
            points = np.arange(len(each)) + np.repeat(self.first[balls[at]] - (np.cumsum(counts) - counts), counts)
            gaps = self.points[points][:, None] - books[self.part[balls[each]]]
            single.append((points, np.where(left[each], np.einsum("...i,...i", gaps, gaps), np.iinfo(np.int64).max).argmin(axis=1)))
            inner = ~leaf & ~one
            balls, left = np.concatenate([self.left[balls[inner]], self.right[balls[inner]]]), np.tile(left[inner], (2, 1))
        return tuple(tuple(map(np.concatenate, zip(*found))) for found in (whole, single))

    def sums(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum and the number of the points that each entry owns."""
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        (balls, entries), (points, others) = self.owned(books)
        np.add.at(total, (self.part[balls], entries), self.total[balls])
        np.add.at(count, (self.part[balls], entries), self.count[balls])
        np.add.at(total, (points // self.size, others), self.points[points])
        np.add.at(count, (points // self.size, others), 1)
        return total, count

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of each vector's parts, one vector in a row, and its squared distance from them."""
        (balls, entries), (points, others) = self.owned(books)
        found = np.zeros(len(self.points), int)
        counts = self.count[balls]
        inside = np.arange(counts.sum()) + np.repeat(self.first[balls] - (np.cumsum(counts) - counts), counts)
        found[inside], found[points] = np.repeat(entries, counts), others
        part = np.repeat(np.arange(PARTS), self.size)
        gaps = self.points - books[part, found]
        codes, errors = np.zeros((self.size, PARTS), int), np.zeros(self.size, np.int64)
        codes[self.place, part] = found
        np.add.at(errors, self.place, np.einsum("ij,ij->i", gaps, gaps))
        return codes, errors


def plant(vectors: DataFrame, width: int) -> DataFrame:
    """The trees over all vectors, in rows of up to 4096, with the ids and labels of these."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                some = batch.slice(start, CHUNK)
                ends = pa.array([0, some.num_rows], pa.int32())
                arrays = forest(whole_numbers(some["vector"], width))
                yield pa.RecordBatch.from_arrays(
                    [*[pa.ListArray.from_arrays(ends, some[c]) for c in ("vec_id", "label")],
                     *[pa.array([a], pa.binary()) for a in arrays.values()]], ["ids", "labels", *arrays])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(rows, f"ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, "
                              + ", ".join(f"{name} binary" for name in ARRAYS))


def refined(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round of k-means: each entry moves to the mean of the parts nearest to it, rounded down."""
    _, entries, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                more = Forest(row, width).sums(books)
                total, count = total + more[0], count + more[1]
        used = np.flatnonzero(np.repeat(count, width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total.ravel()[used]), pa.array(np.repeat(count, width)[used])], ["place", "total", "count"])

    sums = trees.select(*ARRAYS).mapInArrow(rows, "place long, total long, count long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("count").alias("count"))
    moved = books.copy().ravel()
    for place, total, count in sums.collect():  # one row for each number in the codebooks
        moved[place] = total // count
    return moved.reshape(books.shape)


def compress(vectors: DataFrame, entries: int = 16, rounds: int = 6, id_column: str = "vec_id",
             vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector, stored, and the codebooks: parts x entries x width.

    A code has two hex digits for each of the 8 parts; the error is the squared distance between the
    vector, times 4096 and rounded down, and its entries. The codebooks start as the vectors of the
    smallest ids. Vectors that are null or hold null, NaN or infinite components are left out; repeated
    rows stay. Shorter vectors, and those not divisible into 8 parts, are filled up with zeros.
    Components so large that squared distances would not fit into 64 bits (beyond 10,000, at up to
    512 components) count as the largest that does. No vectors give no rows and empty codebooks.
    """
    value = F.col("vector")
    kept = vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    kept = kept.where(value.isNotNull() & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    width = kept.agg(F.max(F.size("vector"))).first()[0]
    width = max(1, -(-(width or 0) // PARTS)) * PARTS
    start = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    numbers = whole_numbers(pa.array([row["vector"] for row in start], pa.list_(pa.float64())), width)
    books = numbers.reshape(len(start), PARTS, width // PARTS).transpose(1, 0, 2)

    trees = stored(plant(kept, width), "vector-trees")
    for _ in range(rounds if len(start) else 0):
        books = refined(trees, books)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select([*ARRAYS]).to_pylist()):
                codes, errors = Forest(row, width // PARTS).codes(books)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, batch["labels"][i].values,
                     pa.array([bytes(c).hex() for c in codes.astype(np.uint8)]), pa.array(errors)],
                    ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    coded = trees.mapInArrow(rows, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")
    return stored(coded, "vector-codes"), books


def compress_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to 8 bytes each, and tell how much each label's vectors lose by it."""
    coded, books = compress(read(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(small_or_whole(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
