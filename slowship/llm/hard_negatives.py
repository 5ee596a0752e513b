"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The vectors are written once as a table with a folder for each leaf of a
hyperplane tree.  Anchors that lie close together are searched together, and a
task reads only the leaves that its anchors can't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowship.llm.hyperplane_tree import LEAF_ROWS, SPLITS, Tree
from slowship.llm.storage import file_system
from slowship.session import run_dir

#: Rows that the split points are chosen from; every row is indexed, and any choice gives the same result.
SAMPLE_ROWS = 4096
#: Anchors that are searched together, and rows that are compared with them at a time.
BLOCK = 128
_READ = 4096
_INDEX = "vec_id long, label long, vector array<double>, leaf int, piece int"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_numbers(rows: pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, vectors) of the rows that take part; component x becomes floor(``scale`` * x)."""
    rows = rows.filter(pc.and_(pc.and_(rows["vec_id"].is_valid(), rows["label"].is_valid()), rows["embedding"].is_valid()))
    sizes = rows["embedding"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    vectors = np.zeros((len(sizes), width))
    vectors[np.arange(width) < sizes[:, None]] = rows["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sound = np.isfinite(vectors).all(1)
    return rows["vec_id"].to_numpy()[sound], rows["label"].to_numpy()[sound], np.floor(vectors[sound] * scale)


def index_vectors(vectors: DataFrame, scale: int, leaf_rows: int = LEAF_ROWS, splits: int = SPLITS) -> tuple[Tree, DataFrame]:
    """Write the rows of ``vectors`` (vec_id, embedding, label) by leaf; return the tree and that table."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(width, 1)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow()
    points = [whole_numbers(b, width, scale)[2] for b in sample.to_batches()]
    tree = Tree(np.concatenate([np.zeros((0, width)), *points]), total, leaf_rows, splits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, pieces = 0, np.array(tree.pieces)
        for batch in batches:
            ids, labels, values = whole_numbers(batch, width, scale)
            leaf = tree.leaves(values)
            piece = (seen + np.arange(len(ids))) % pieces[leaf]  # a crowded leaf is shared out evenly
            seen += len(ids)
            lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * width, values.ravel())
            yield pa.record_batch({"vec_id": ids, "label": labels, "vector": lists, "leaf": leaf, "piece": piece.astype(np.int32)})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            leaf, values = batch["leaf"].to_numpy(), batch["vector"].flatten().to_numpy().reshape(-1, width)
            for x in np.unique(leaf):
                found = tree.ranges(x, values[leaf == x])
                low, high = seen.get(x, found)
                seen[x] = np.array([np.minimum(low, found[0]), np.maximum(high, found[1])])
        yield pa.RecordBatch.from_pylist([{"leaf": int(x), "low": low, "high": high} for x, (low, high) in seen.items()], pa.schema(
            [("leaf", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))

    path = run_dir(spark, "vector-index")
    rows.mapInArrow(place, _INDEX).repartition(sum(tree.pieces), "leaf", "piece").drop("piece").write.partitionBy("leaf").parquet(path)
    index = spark.read.schema("vec_id long, label long, vector array<double>, leaf int").parquet(path)
    # One row for each file and leaf: as many as the tree has leaves and pieces, however many vectors they hold.
    for leaf, low, high in index.select("leaf", "vector").mapInArrow(measure, "leaf int, low array<double>, high array<double>").collect():
        tree.widen(leaf, np.array([low, high]))
    return tree, index


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
                        scale: int = 256, leaf_rows: int = LEAF_ROWS, splits: int = SPLITS) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) that ``anchors`` selects by vec_id and label.

    A row's score is its inner product with the anchor, over components rounded
    down to whole numbers after multiplication by ``scale``.  An anchor's positives
    are the ``positives`` best other rows of its label.  For each of them, the
    ``negatives`` best rows of other labels are returned whose score lies within
    ``window``, in percent of the positive's.  Equal scores are ordered by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; a positive without negatives gives no row.  Rows with a null
    id, label, vector or component, or one that isn't finite, take no part.
    Shorter vectors count as filled up with zeros.  Repeated rows are rows of their
    own, so an anchor's copy is one of its positives.  Scores are exact up to 2^53.
    Other columns are ignored; an empty table gives an empty result.
    """
    tree, index = index_vectors(vectors, scale, leaf_rows, splits)
    files = {}
    for path in index.inputFiles():
        files.setdefault(int(path.rsplit("/leaf=", 1)[1].split("/")[0]), []).append(path)

    def read(leaf: int) -> Iterator[tuple]:
        for path in files.get(leaf, ()):
            system, place = file_system(path)
            with pq.ParquetFile(system.open_input_file(place)) as file:
                for batch in file.iter_batches(_READ, columns=["vec_id", "label", "vector.list.element"]):
                    yield (batch["vec_id"].to_numpy(), batch["label"].to_numpy(),
                           batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1))

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                yield mine(batch[start:start + BLOCK])

    def mine(block: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()[:, None]
        queries = block["vector"].flatten().to_numpy().reshape(block.num_rows, -1)
        every = np.full((len(ids), 1), np.inf)
        found, partner = tree.search(queries, -every, every, positives + 1, read, lambda other: other == labels)
        found, partner = found[:, 0], partner[:, 0]
        # The anchor is its own match once, if it is among the best at all.
        own = (partner == ids[:, None]) & (found == np.einsum("ij,ij->i", queries, queries)[:, None])
        drop = np.where(own.any(1), own.argmax(1), positives)
        rest = np.arange(positives + 1) != drop[:, None]
        score, partner = found[rest].reshape(-1, positives), partner[rest].reshape(-1, positives)
        there = score > -np.inf
        low = np.where(there, np.ceil(score * window[0] / 100), np.inf)
        high = np.where(there, np.floor(score * window[1] / 100), -np.inf)
        against, negative = tree.search(queries, low, high, negatives, read, lambda other: other != labels)
        anchor, positive, rank = np.nonzero(against > -np.inf)
        return pa.record_batch({
            "anchor_id": ids[anchor], "positive_id": partner[anchor, positive], "rank": (rank + 1).astype(np.int32),
            "negative_id": negative[anchor, positive, rank], "positive_score": score[anchor, positive].astype(np.int64),
            "negative_score": against[anchor, positive, rank].astype(np.int64)})

    chosen = index.where(anchors)
    tasks = max(1, ceil(chosen.count() / BLOCK))
    return chosen.repartitionByRange(tasks, "leaf", "vec_id").select("vec_id", "label", "vector").mapInArrow(mined, _FOUND)
