"""Hard negatives: for an anchor and each of its positives, other-labelled vectors that score almost as high.

Scores are exact integer inner products of quantised vectors. Every vector keeps its norm and
its angles to a few reference directions. The angle between two vectors lies between the
difference and the sum of their angles to a reference, so norms and angles bound a score before it is
computed. Vectors are dealt to cells of bounded size, in which those of one label and similar angles stand
together in slices; anchors visit every cell and are scored only against the slices whose
bounds overlap the scores looked for. What the cells find is merged per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.storage import stored

SCALE = 256
REFERENCES = 8
#: The reference directions are chosen among so many vectors; they steer the work, not the result.
SAMPLED_VECTORS = 2048
CELL_ROWS = 16384
SLICE_ROWS = 256
ANCHORS_AT_ONCE = 256
_PACKED = "vec_id long, label long, anchor boolean, reference int, norm double, angles binary, vector binary"


def reference_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Up to ``count`` unit vectors among ``vectors``, each the farthest from those chosen before."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    chosen, nearest = [0], np.full(len(units), -1.0)
    while len(chosen) < min(count, len(units)):
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
        chosen.append(int(nearest.argmin()))
    return units[chosen]


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce("anchor", F.lit(False)).alias("anchor"),
                    F.col("embedding").cast("array<double>")))


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Quantised vectors with their norms and angles to the reference directions, the nearest of which is named."""
    limit = min(2**31 - 1, int((2**62 / size) ** 0.5))
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLED_VECTORS).select("embedding").toArrow()
    directions = reference_directions(np.array(sample["embedding"].to_pylist(), np.float64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("embedding").flatten().to_numpy().reshape(-1, size)
            whole = np.clip(np.floor(SCALE * raw), -limit, limit)
            norms = np.linalg.norm(whole, axis=1)
            angles = np.arccos(np.clip(whole @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("anchor"), pa.array(
                    (angles.argmin(1) if len(raw) else np.empty(0)).astype(np.int32)), pa.array(norms),
                 _binary(angles), _binary(whole.astype(np.int32))],
                ["vec_id", "label", "anchor", "reference", "norm", "angles", "vector"])

    return vectors.mapInArrow(pack, _PACKED)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class _Rows:
    """Vectors of a shuffled table as arrays."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels, self.norms = (table[c].to_numpy() for c in ("vec_id", "label", "norm"))
        self.angles, self.vectors = _matrix(table["angles"], np.float64), _matrix(table["vector"], np.int32)
        self.positives = table["positives"].to_pylist()


class Cell:
    """The vectors of one cell, in slices of one label and similar angles wherever possible."""

    def __init__(self, rows: _Rows):
        order = np.lexsort((rows.angles[:, rows.angles.sum(0).argmin()], rows.labels))
        self.ids, self.labels, norms, angles, self.vectors = (
            x[order] for x in (rows.ids, rows.labels, rows.norms, rows.angles, rows.vectors))
        starts = np.arange(0, len(order), SLICE_ROWS)
        self.slices = [slice(s, s + SLICE_ROWS) for s in starts]
        self.sizes = np.diff(np.append(starts, len(order)))
        self.least, self.most = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
        self.short, self.long = np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)
        self.first_label, self.last_label = self.labels[starts], self.labels[starts + self.sizes - 1]

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each anchor can have in each slice, with room for rounding."""
        at = angles[:, None, :]
        apart = np.maximum(self.least - at, at - self.most).max(2).clip(0) - 1e-6
        around = np.minimum(at + self.most, 2 * np.pi - at - self.least).min(2) + 1e-6
        high, low = np.cos(apart.clip(0)), np.cos(around.clip(0, np.pi))
        room = 1 + 1e-9 * norms[:, None] * self.long
        return (norms[:, None] * np.where(low > 0, self.short, self.long) * low - room,
                norms[:, None] * np.where(high > 0, self.long, self.short) * high + room)

    def scores(self, vectors: np.ndarray, norms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of the anchors in every slice ``wanted``; elsewhere the least number there is.

        Sums never exceed the product of the norms, which tells what kind of number holds them exactly.
        """
        largest = norms.max() * self.long.max()
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        found = np.full((len(vectors), len(self.ids)), np.finfo(kind).min if kind != np.int64 else np.iinfo(kind).min, kind)
        anchors = vectors.astype(kind)
        for part, rows in zip(self.slices, wanted.T):
            at = np.flatnonzero(rows)
            if len(at):
                found[at, part] = anchors[at] @ self.vectors[part].astype(kind).T
        return found


def _first(owners: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """All three sorted by owner, falling score and id, with the place of each row among its owner's."""
    order = np.lexsort((ids, -scores, owners))
    owners, scores, ids = owners[order], scores[order], ids[order]
    return owners, scores, ids, np.arange(len(owners)) - np.searchsorted(owners, owners)


def nearest_of_label(cell: Cell, anchors: _Rows, at: slice, count: int) -> Iterator[tuple]:
    """(anchor, other id, score): at most ``count`` best other vectors of the anchor's label in this cell."""
    labels = anchors.labels[at]
    low, high = cell.bounds(anchors.angles[at], anchors.norms[at])
    mine = (cell.first_label <= labels[:, None]) & (labels[:, None] <= cell.last_label)
    whole = mine & (cell.first_label == cell.last_label) & (cell.sizes > count)
    enough = np.where(whole, low, -np.inf).max(1, keepdims=True)
    scores = cell.scores(anchors.vectors[at], anchors.norms[at], mine & (high >= enough))
    none = scores.dtype.type(np.finfo(scores.dtype).min if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min)
    scores[(labels[:, None] != cell.labels) | (anchors.ids[at][:, None] == cell.ids)] = none
    last = max(0, scores.shape[1] - count)
    owners, columns = np.nonzero((scores >= np.partition(scores, last, 1)[:, last:last + 1]) & (scores > none))
    owners, found, ids, place = _first(owners, scores[owners, columns].astype(np.int64), cell.ids[columns])
    keep = place < count
    yield anchors.ids[at][owners[keep]], ids[keep], found[keep]


def just_below(cell: Cell, anchors: _Rows, at: slice, count: int, percents: tuple[int, int]) -> Iterator[tuple]:
    """(anchor, positive, other id, score): per positive at most ``count`` best other-labelled vectors in its window."""
    labels = anchors.labels[at]
    windows = [[(-(-percents[0] * p["score"] // 100), percents[1] * p["score"] // 100) for p in positives]
               for positives in anchors.positives[at]]
    floor = np.array([min(w[0] for w in window) for window in windows])[:, None]
    ceiling = np.array([max(w[1] for w in window) for window in windows])[:, None]
    low, high = cell.bounds(anchors.angles[at], anchors.norms[at])
    own = (cell.first_label == cell.last_label) & (cell.first_label == labels[:, None])
    scores = cell.scores(anchors.vectors[at], anchors.norms[at], ~own & (low <= ceiling) & (high >= floor))
    owners, columns = np.nonzero((scores >= floor) & (scores <= ceiling) & (labels[:, None] != cell.labels))
    owners, found, ids, _ = _first(owners, scores[owners, columns].astype(np.int64), cell.ids[columns])
    edges = np.searchsorted(owners, np.arange(len(labels) + 1))
    for number, window in enumerate(windows):
        run = slice(edges[number], edges[number + 1])
        for positive, (least, most) in zip(anchors.positives[at][number], window):
            start = run.start + int(np.searchsorted(-found[run], -most))
            stop = min(start + count, run.start + int(np.searchsorted(-found[run], -least, "right")))
            if start < stop:
                yield (np.full(stop - start, anchors.ids[at][number]), np.full(stop - start, positive["id"]),
                       ids[start:stop], found[start:stop])


def _visit(vectors: DataFrame, anchors: DataFrame, cells: int, search: Callable, names: list[str]) -> DataFrame:
    """Let every anchor visit every cell: (names) as ``search(cell, anchors, at)`` finds them.

    In each task a cell's vectors come first and stay; the anchors then pass in batches, however many they are.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, cell = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            marks = np.stack([table["cell"].to_numpy(), table["visits"].to_numpy()])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                if marks[0, start] != number:
                    number, parts, cell = marks[0, start], [], None
                part = table.slice(start, end - start)
                if not marks[1, start]:
                    parts.append(part)
                    continue
                if parts:
                    cell, parts = Cell(_Rows(pa.concat_tables(parts))), []
                if cell:
                    guests = _Rows(part)
                    for first in range(0, len(guests.ids), ANCHORS_AT_ONCE):
                        for found in search(cell, guests, slice(first, first + ANCHORS_AT_ONCE)):
                            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names)

    kind = "array<struct<id:long,score:long>>"
    columns = ["cell", "visits", "vec_id", "label", "norm", "angles", "vector", "positives"]
    staying = vectors.withColumns({"visits": F.lit(0), "positives": F.lit(None).cast(kind)})
    visiting = anchors.withColumns({"visits": F.lit(1), "cell": F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))})
    both = staying.select(columns).unionByName(visiting.select(columns))
    return (both.repartitionById(cells, F.col("cell")).sortWithinPartitions("cell", "visits")
            .mapInArrow(scan, ", ".join(f"{name} long" for name in names)))


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Per key the ``count`` best of what the cells found, as an array ``best`` of (id, score)."""
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("cost"), "id"))), 1, count)
    return found.groupBy(*keys).agg(F.transform(ranked, lambda r: F.struct(r.id.alias("id"), (-r.cost).alias("score"))).alias("best"))


def _cell(sizes: dict[int, int]) -> tuple[Column, int]:
    """The cell of a vector: those of one reference share as many cells as their number needs."""
    first, needed = {}, {reference: -(-size // CELL_ROWS) for reference, size in sizes.items()}
    for reference in sorted(needed):
        first[reference] = sum(needed[r] for r in first)
    pick = F.lit(0)
    for reference, count in needed.items():
        pick = F.when(F.col("reference") == reference, F.lit(first[reference]) + F.pmod(F.xxhash64("vec_id"), F.lit(count))).otherwise(pick)
    return pick.cast("int"), sum(needed.values())


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 5, percents: tuple[int, int] = (80, 100)) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (vec_id, label, embedding, anchor). Components are multiplied by ``SCALE`` and rounded down; a
    score is the inner product of two vectors, the higher the better, then the smaller vec_id. An anchor's positives are its
    ``positives`` best other vectors of the same label. For each, the ``negatives`` best vectors of other labels are
    returned whose score is within ``percents`` of the positive's; there may be none.

    Rows with a NULL vec_id, label or vector, with no, a NULL or a non-finite component, or with a vector shorter than the longest
    take no part. Of rows that repeat a vec_id the least by label and vector counts. Components are limited so that
    scores fit 64 bits. A NULL ``anchor`` is false. Without rows or anchors nothing is returned. Other columns are ignored.
    """
    usable = _usable(vectors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row")).select("vec_id", "row.*")
    usable = stored(usable, "vectors")
    size = usable.agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        found = usable.select(*[F.lit(0).cast("long").alias(c) for c in ("anchor_id", "positive_id", "id", "positive_score", "score")],
                              F.lit(0).alias("rank"))
    else:
        packed = stored(_packed(usable.where(F.size("embedding") == size), size), "angles")
        cell, cells = _cell({row.reference: row["count"] for row in packed.groupBy("reference").count().collect()})
        packed = packed.withColumn("cell", cell)
        anchors = packed.where("anchor").drop("cell")
        near = _visit(packed, anchors.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>")), cells,
                      lambda c, a, at: nearest_of_label(c, a, at, positives), ["anchor_id", "id", "score"])
        near = stored(_best(near, ["anchor_id"], positives).withColumnsRenamed({"anchor_id": "vec_id", "best": "positives"}), "positives")
        below = _visit(packed, anchors.join(near, "vec_id"), cells, lambda c, a, at: just_below(c, a, at, negatives, percents),
                       ["anchor_id", "positive_id", "id", "score"])
        merged = _best(below, ["anchor_id", "positive_id"], negatives)
        scored = near.select(F.col("vec_id").alias("anchor_id"), F.inline("positives").alias("positive_id", "positive_score"))
        found = (merged.join(scored, ["anchor_id", "positive_id"])
                 .select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "other"))
                 .select("anchor_id", "positive_id", "positive_score", (F.col("place") + 1).alias("rank"), "other.id", "other.score"))
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
