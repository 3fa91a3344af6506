"""Hard negatives for embedding models, by the threshold algorithm of Fagin, Lotem and Naor.

An anchor's positives are the rows of its own label that are most like it. For
each positive, the rows of other labels count whose likeness lies in a window
below the positive's: like the anchor, but not so much that the label is in doubt.

Rows are dealt out in blocks. A block keeps a list per dimension, sorted by
component. For an anchor its lists are read from the end that suits the sign of the
anchor's component, all to the same depth, and each row that turns up is scored
in full. No row further down scores more than the components read last would
together. Once this threshold lies below the last score that a window needs, the
window is done. Scores are whole numbers, so ties are exact.

Anchors reach the blocks in passes of bounded size, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import cut_lineage

POSITIVES, NEGATIVES = 5, 3
LEAST, MOST = 50, 95              # percent of the positive's score that a negative's may have
SCALE = 256
LARGEST = 1 << 25                 # of a scaled component, so that scores fit 64 bits
ROWS_PER_BLOCK = 65_536           # at most, about
COMPONENTS_PER_PASS = 4_000_000   # of anchors that are sent to the blocks at once
FIRST_DEPTH, DEEPER = 16, 4
_ANY = np.iinfo(np.int64)


def scaled_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of all rows that take part, components as whole numbers.

    Rows without identifier, label or vector do not, nor do those with a component that is null, not finite or beyond 2**17 in size.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < LARGEST))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _as_wide(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _exact_for(largest: int) -> type:
    """The fastest type that holds sums of whole numbers up to ``largest`` exactly."""
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


class Block:
    """Rows in order of their identifiers, with a sorted list for each dimension.

    ``largest`` is the size of the largest component of any anchor.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, largest: int = LARGEST):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, matrix = ids[order], labels[order], matrix[order]
        self.lists = np.ascontiguousarray(np.argsort(matrix, axis=0).T.astype(np.int32))
        self.values = np.take_along_axis(matrix.T, self.lists, axis=1)
        self.matrix = matrix.astype(_exact_for(matrix.shape[1] * int(np.abs(matrix).max(initial=0)) * largest))

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the first ``k`` allowed rows in it and their scores: high ones first, then small identifiers.

        Once fewer rows are left than the next stretch of the lists is long, they are scored without being looked up there.
        """
        n, up, down = len(self.ids), anchor > 0, anchor < 0
        wanted, waiting, done, depth = anchor.astype(self.matrix.dtype), allowed.copy(), 0, min(FIRST_DEPTH, len(self.ids))
        lowest, parts, highest = min(low for low, _ in windows), [], _ANY.min
        while True:
            if rest := waiting.sum() <= len(anchor) * (depth - done):
                new = np.flatnonzero(waiting)
            else:
                met = np.zeros(n, bool)
                met[self.lists[up, n - depth:n - done]] = True
                met[self.lists[down, done:depth]] = True
                new = np.flatnonzero(met & waiting)
                waiting[new] = False
            score = (self.matrix[new] @ wanted).astype(np.int64)
            parts.append((new, score))
            highest = max(highest, score.max(initial=_ANY.min))
            limit = _ANY.min if rest else int(anchor[up] @ self.values[up, n - depth] + anchor[down] @ self.values[down, depth - 1])
            if rest or limit < max(highest, lowest):   # else no window can be done
                rows, scores = (np.concatenate(p) for p in zip(*parts, strict=True))
                found = [_best(rows, scores, low, high, k) for low, high in windows]
                if rest or all(limit < low or len(s) == k and limit < s[-1] for (low, _), (_, s) in zip(windows, found, strict=True)):
                    return found
            done, depth = depth, min(n, depth * DEEPER)


def _best(rows: np.ndarray, scores: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` rows with scores from ``low`` to ``high``, and these."""
    inside = np.flatnonzero((scores >= low) & (scores <= high))
    if len(inside) > k:
        own = scores[inside]
        inside = inside[own >= np.partition(own, len(own) - k)[len(own) - k]]
    inside = inside[np.lexsort((rows[inside], -scores[inside]))][:k]
    return rows[inside], scores[inside]


def _passes(anchors: DataFrame) -> Iterator[pa.Table]:
    """The anchors in tables of about ``COMPONENTS_PER_PASS`` components."""
    passes = -(-(anchors.agg(F.sum(F.size("vector"))).first()[0] or 0) // COMPONENTS_PER_PASS) or 1
    for number in range(passes):
        yield anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()


def _search_blocks(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per anchor the best rows of each block: its positives, or if these are given, negatives for each of them."""
    found = None
    for table in _passes(anchors):
        if not table.num_rows and found is not None:
            continue
        shared = rows.sparkSession.sparkContext.broadcast(table.combine_chunks())   # of bounded size

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = pa.Table.from_batches(batches) if (batches := list(batches)) else None   # a block
            asked = shared.value
            if own is None or not own.num_rows or not asked.num_rows:
                return
            own = own.combine_chunks()
            matrix, wanted = _matrix(own["vector"].chunk(0)), _matrix(asked["vector"].chunk(0))
            width = max(matrix.shape[1], wanted.shape[1])
            block = Block(own["vec_id"].to_numpy(), own["label"].to_numpy(), _as_wide(matrix, width), int(np.abs(wanted).max(initial=0)))
            wanted = _as_wide(wanted, width)
            result: list[tuple[int, int | None, int | None, np.ndarray, np.ndarray]] = []
            for name, label, anchor, positives in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), wanted, asked["positives"].to_pylist(), strict=True):
                alike = block.labels == label
                if positives is None:
                    [(best, scores)] = block.search(anchor, alike & (block.ids != name), [(_ANY.min, _ANY.max)], POSITIVES)
                    result.append((name, None, None, block.ids[best], scores))
                    continue
                windows = [(-(-LEAST * p["score"] // 100), MOST * p["score"] // 100) for p in positives]
                open_windows = [i for i, (low, high) in enumerate(windows) if low <= high]
                if open_windows:
                    for i, (best, scores) in zip(open_windows, block.search(anchor, ~alike, [windows[i] for i in open_windows], NEGATIVES), strict=True):
                        result.append((name, positives[i]["id"], positives[i]["score"], block.ids[best], scores))
            sizes = [len(r[3]) for r in result]
            repeated = [pa.array([r[i] for r in result], pa.int64()).take(pa.array(np.repeat(np.arange(len(result)), sizes))) for i in range(3)]
            joined = [pa.array(np.concatenate([r[i] for r in result]) if result else [], pa.int64()) for i in (3, 4)]
            yield pa.RecordBatch.from_arrays([*repeated, *joined], names=["anchor_id", "positive_id", "positive_score", "id", "score"])

        part = rows.mapInArrow(search, "anchor_id long, positive_id long, positive_score long, id long, score long")
        found = part if found is None else found.unionByName(part)
    return found


def _first(found: DataFrame, per: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group over all blocks, with their ``rank``."""
    best = Window.partitionBy(*per).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all rows that are anchors.

    ``vectors`` has ``vec_id, embedding, label``. Missing components of shorter vectors count as 0. Rows that
    repeat an identifier are found each on their own, but never for an anchor of the same identifier; as an
    anchor, the one with the smallest label, then vector, counts.
    """
    usable = scaled_rows(vectors)
    # Work grows with rows times anchors, so blocks are dealt out by rows and not by bytes; few rows still give every task a block.
    n = usable.count()
    blocks = max(1, -(-n // ROWS_PER_BLOCK), int(n ** 0.5) // 16)
    rows = cut_lineage(usable.repartition(blocks, "vec_id"))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_a")).select("vec_id", "_a.*")
    positives = _first(_search_blocks(rows, anchors.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))), ["anchor_id"], POSITIVES)
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("id", "score")).alias("positives"))   # POSITIVES at most
    found = _first(_search_blocks(rows, cut_lineage(anchors.join(listed, "vec_id"))), ["anchor_id", "positive_id", "positive_score"], NEGATIVES)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
