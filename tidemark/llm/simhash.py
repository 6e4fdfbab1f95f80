"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Similar fingerprints are found through an embedding. Each fingerprint is split into segments and
mapped to the point whose coordinates are the segments' popcounts. Flipping a bit moves that point
by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. A range join on the integer grid therefore has no false negatives, and
its candidate pairs are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.operators.joins import lookup_join, salted_join
from tidemark.operators.linkage import connected_components
from tidemark.sources.scratch import materialize

_SEED = 42
_BATCH_CELLS = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose fingerprints differ in at most ``max_distance`` bits.

    ``segments`` must divide 64. More segments give a finer grid: with 32, two unrelated
    fingerprints are a candidate pair with a probability of about 2e-11 at distance 2, and each is
    replicated to about 49 cells. The cell count grows as ``segments ** ceil(max_distance / 2)``.
    A cell with over ``max_cell`` fingerprints is split on a finer grid without affecting results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32
    max_cell: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.segments, self.max_cell) < 1
            or self.max_distance < 0
        ):
            raise ValueError(f"parameters out of range: {self}")
        if 64 % self.segments:
            raise ValueError(f"{self.segments} segments do not divide 64 bits")

    def fingerprint(self, text: str = "text") -> Column:
        """Return a 64-bit long with the bits that are set in over half of a text's shingle hashes.

        Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle
        is treated as one shingle, and a null or blank text has fingerprint zero.
        """
        return batches.apply_text_udf(
            self._fingerprints, "long", batches.clean_text_column(text)
        )

    def components(
        self, docs_df: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest key in the row's connected component, so matching is
        transitive. Null and blank texts are duplicates of one another. Duplicate input rows are
        preserved. Rows with null keys are included, but ``component_id`` is null only if every key
        in the component is null. Other columns are ignored, and empty input gives an empty result.
        """
        fingerprints_df = docs_df.select(
            batches.column(key).alias("id"), self.fingerprint(text).alias("node")
        )
        fingerprints_df = materialize(fingerprints_df, "fingerprints")
        labelled_df = materialize(self._labelled(fingerprints_df), "components")
        min_ids_df = labelled_df.groupBy("label").agg(F.min("id").alias("component_id"))
        components_df = lookup_join(
            labelled_df.select("node", "label"), min_ids_df, ["label"]
        ).drop("label")
        return salted_join(fingerprints_df, components_df, ["node"]).select(
            F.col("id").alias(key), F.col("node").alias("fingerprint"), "component_id"
        )

    def deduplicate(
        self, docs_df: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one full row per component: the one with the smallest key, nulls last.

        Ties on the key are broken by hash, and exact duplicate rows are reduced to one.
        """
        key_col = batches.column(key)
        digest = F.xxhash64(batches.clean_text_column(text))
        row_id = F.struct(
            key_col.isNull().alias("last"), key_col.alias("key"), digest.alias("digest")
        )
        fingerprints_df = docs_df.select(
            row_id.alias("id"), self.fingerprint(text).alias("node")
        )
        labelled_df = self._labelled(materialize(fingerprints_df, "fingerprints"))
        min_ids_df = labelled_df.groupBy("label").agg(F.min("id").alias("id"))

        # Spark also applies this window limit before the shuffle, so duplicate rows cause no skew.
        row_number = F.row_number().over(Window.partitionBy("id").orderBy("tie"))
        rows_df = docs_df.select(row_id.alias("id"), F.struct("*").alias("row"))
        rows_df = rows_df.withColumn("tie", F.xxhash64(F.col("row").cast("string")))
        rows_df = rows_df.withColumn("copy", row_number).filter("copy = 1")
        return rows_df.join(min_ids_df, "id", "left_semi").select("row.*")

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return (``node``, ``other``) edges that connect near duplicates among distinct nodes.

        The edges give the same connected components as the full set of matching pairs. Two points
        within the maximum distance share a grid cell within half that distance of both, so each
        point is replicated to all such cells. Only a spanning forest of each cell's verified pairs
        is emitted, which keeps the output linear in the fingerprint count even for dense clusters.

        No task buffers an oversized cell. Its fingerprints are joined again on the grid of one-bit
        segments, where cell size is bounded by the number of cells per point: 65 at distance 2.
        """
        nodes_df = fingerprints_df.select("node")
        cells_df = batches.map_batches(nodes_df, self._post, "cell long, node long")
        partitioned_df = cells_df.repartition("cell").sortWithinPartitions("cell")
        edges_df = batches.map_batches(
            partitioned_df, self._verify, "node long, other long"
        )
        if self.segments == 64:
            return edges_df
        edges_df = materialize(edges_df, "links")
        overflow_df = edges_df.filter("other IS NULL").distinct()
        return edges_df.filter("other IS NOT NULL").union(
            replace(self, segments=64).links(overflow_df)
        )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one row per fingerprint, with the number of set bits in each segment."""
        width = 64 // self.segments
        shifted = fingerprints.view(np.uint64)[:, None] >> np.arange(
            0, 64, width, dtype=np.uint64
        )
        return np.bitwise_count(shifted & np.uint64(2**width - 1)).astype(np.int8)

    def _labelled(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return each distinct fingerprint ``node`` with its minimum ``id`` and component label."""
        distinct_df = fingerprints_df.groupBy("node").agg(F.min("id").alias("id"))
        labels_df = connected_components(self.links(distinct_df))
        return distinct_df.join(labels_df, "node", "left").withColumn(
            "label", F.nvl("label", "node")
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        bit_votes = np.zeros((len(texts), 64), np.int64)
        bin_offsets = np.arange(8) * 256
        for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            if words := text.lower().split():
                shifted = [
                    words[start:]
                    for start in range(min(self.shingle_words, len(words)))
                ]
                shingles = map(b" ".join, zip(*shifted))
                hashes = np.fromiter(
                    map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
                )
                bins = hashes.view(np.uint8).reshape(-1, 8) + bin_offsets
                byte_counts = np.bincount(bins.ravel(), minlength=2048).reshape(8, 256)
                bit_votes[row] = 2 * (
                    byte_counts.astype(float) @ _BYTE_TO_BITS
                ).ravel() - len(hashes)
        return pa.array(np.packbits(bit_votes > 0, bitorder="little").view("<i8"))

    def _moves(self) -> np.ndarray:
        """Return all grid offsets with a Manhattan length of at most ``ceil(max_distance / 2)``."""
        unit_vectors = np.eye(self.segments, dtype=np.int8)
        steps = np.vstack([0 * unit_vectors[:1], unit_vectors, -unit_vectors])
        offsets = steps[:1]
        for _ in range((self.max_distance + 1) // 2):
            offsets = np.unique(
                (offsets[:, None] + steps).reshape(-1, self.segments), axis=0
            )
        return offsets

    def _post(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        offsets = self._moves()
        width = 64 // self.segments
        # A popcount fits in its own segment's bits, so a cell's coordinates pack into one long.
        strides = 1 << np.arange(0, 64, width)
        chunk_size = max(1, _BATCH_CELLS // len(offsets))
        for batch in record_batches:
            for start in range(0, len(batch), chunk_size):
                nodes = batch["node"].slice(start, chunk_size).to_numpy()
                points = self.embed(nodes)
                in_bounds = ((points[:, None] + offsets).view(np.uint8) <= width).all(
                    axis=2
                )
                node_indices, offset_indices = np.nonzero(in_bounds)
                cells = (points @ strides)[node_indices] + (offsets @ strides)[
                    offset_indices
                ]
                yield pa.record_batch([cells, nodes[node_indices]], ["cell", "node"])

    def _verify(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges from rows sorted by cell. Nodes in oversized cells get a null ``other``."""
        cells = nodes = oversized_cells = np.zeros(0, np.int64)
        for batch in record_batches:
            cells = np.append(cells, batch["cell"].to_numpy())
            nodes = np.append(nodes, batch["node"].to_numpy())
            pending_cell = cells[-1]
            if self.segments < 64:
                shifted_cells = cells[self.max_cell :]
                oversized_cells = np.union1d(
                    oversized_cells[-1:],
                    shifted_cells[shifted_cells == cells[: len(shifted_cells)]],
                )
                is_overflow = np.isin(cells, oversized_cells)
                overflow_nodes = np.unique(nodes[is_overflow])
                yield pa.record_batch(
                    {
                        "node": overflow_nodes,
                        "other": pa.nulls(len(overflow_nodes), "int64"),
                    }
                )
                cells = cells[~is_overflow]
                nodes = nodes[~is_overflow]
            pending_start = np.searchsorted(cells, pending_cell)
            yield self._forest(cells[:pending_start], nodes[:pending_start])
            cells = cells[pending_start:]
            nodes = nodes[pending_start:]
        yield self._forest(cells, nodes)

    def _forest(self, cells: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        """Compare all pairs within each cell and link each node to its component's minimum node."""
        active = np.flatnonzero(cells[1:] == cells[:-1]) + 1
        candidates = np.union1d(nodes[active], nodes[active - 1])
        roots = np.arange(len(candidates))
        lag = 1
        while len(active):
            pairs = np.stack([nodes[active], nodes[active - lag]])
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                <= self.max_distance
            )
            roots = _union_pairs(roots, np.searchsorted(candidates, pairs[:, is_match]))
            lag += 1
            active = active[(active >= lag) & (cells[active] == cells[active - lag])]
        has_parent = candidates != candidates[roots]
        return pa.record_batch(
            [candidates[has_parent], candidates[roots][has_parent]], ["node", "other"]
        )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge ``pairs`` by vectorised union-find, leaving each element pointing at its root."""
    while ((pair_roots := roots[pairs])[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
