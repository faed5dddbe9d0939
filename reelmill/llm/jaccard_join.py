"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated. Each unique text gets a count vector and a prefix of its rarest shingles.
2. Similar sets must share a prefix shingle, so those shingles serve as blocking keys (cells).
   In each cell an R-tree of count vectors finds candidate pairs, which are merged into connected components.
   Long texts are also filtered with finer count vectors whose dimension grows with the text length.
3. The texts of each component are fetched, and pairs that pass the R-tree filter are verified on their sets.
   In a large component, a text is shuffled only to tiles with texts that it shares a cell with.

Tasks emit only per-text counts and spanning edges, never the pairs. Skewed cells and large components
are split into tiles, so nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    lower,
    md5,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from reelmill.llm.arrays import (
    to_bytes_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_sums,
    slices_by_size,
    iter_text_slices,
    rebatch_by_key,
)
from reelmill.llm.components import ROOTS_SCHEMA, DisjointSets, id_component_roots
from reelmill.llm.corpus import (
    prepare_lookup,
    select_texts_with_id,
    sample_texts,
    exclude_documents,
)
from reelmill.llm.count_tree import (
    CountForest,
    FineCountVectors,
    meets_jaccard_threshold,
)
from reelmill.llm.memory import fit_on_sample, shuffles_removed
from reelmill.llm.shingles import RarityModel, ShingleSets
from reelmill.llm.tiles import TileBlocks, by_tile, assign_tiles, sum_link_counts
from reelmill.operators.joins import lookup_join
from reelmill.sources.storage import materialize, scratch_scope

BLOCK_TEXTS = 1024
N_GROUPS = 256
# A block holds fewer texts if they have more shingles than this.
_SHINGLES_PER_TEXT = 1024
# Above this many tiles, a text's fine count vector is omitted: its copies would be larger than the text.
_MAX_FINE_TILES = 16
_BYTES_AT_ONCE = 1 << 20
_SHINGLES_AT_ONCE = 1 << 18


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return one row ``(doc_id, n_shingles, component_id, n_links)`` per document.

    Two documents are linked if the Jaccard similarity of their shingle sets (see ``ShingleSets.of``) is
    at least ``percent``. ``n_links`` counts a document's direct links, and ``component_id`` is the smallest
    id in its connected component. Shingles are compared by 64-bit hashes, and texts by 128-bit hashes.

    A text that is null or has no words has no links. Long texts are not truncated. Rows without a
    ``doc_id`` are ignored. Duplicate rows count once; if an id has several different texts, the one with
    the smallest digest is used.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    texts = select_texts_with_id(docs).withColumn("digest", unhex(md5("text")))
    doc_digests = materialize(
        texts.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    )
    copy_counts = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("node"), count("*").alias("n_copies")
    )

    with scratch_scope(docs.sparkSession) as scope, shuffles_removed(docs.sparkSession):
        sketches = _compute_sketches(texts, shingle_words, percent).dropDuplicates(
            ["digest"]
        )
        nodes = materialize(sketches.join(copy_counts, "digest"))
        cells = _find_shared_prefix_cells(nodes)
        components = id_component_roots(
            _generate_candidate_edges(nodes, cells, percent, block_texts)
        )
        nodes = nodes.select("node", "digest", "n_copies", "n_shingles")
        candidates = materialize(
            nodes.join(
                components.union(components.select("root", "root").distinct()), "node"
            )
        )
        link_counts = materialize(
            _verify_candidates(
                texts, candidates, cells, shingle_words, percent, block_texts
            )
        )
        roots = id_component_roots(link_counts.select("node", "root"))
        summary = nodes.join(sum_link_counts(link_counts), "node", "left").join(
            roots, "node", "left"
        )
        summary = scope.keep(materialize(summary))

    has_words = col("n_shingles") > 0
    n_links = col("n_copies") - 1 + coalesce("n_links", lit(0))
    return lookup_join(doc_digests, summary, "digest", spread_by=["doc_id"]).select(
        "doc_id",
        "n_shingles",
        when(has_words, coalesce("root", "node"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, n_links).otherwise(0).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the documents with the smallest id in each connected component, preserving all columns."""
    return exclude_documents(
        docs,
        find_similar_documents(docs, shingle_words, percent).filter(
            "doc_id != component_id"
        ),
    )


def _compute_sketches(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compute each text's ``n_shingles``, ``prefix``, and count vectors ``point`` and ``fine``."""
    rarity_params = fit_on_sample(
        sample_texts(texts),
        lambda sample: tuple(RarityModel.of(sample["text"], shingle_words)),
    )
    rarity_broadcast = texts.sparkSession.sparkContext.broadcast(rarity_params)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingles = ShingleSets.of(
                batch["text"], shingle_words, RarityModel(*rarity_broadcast.value)
            )
            # A similar set contains at least `percent` of this set, so it must overlap a prefix of this length.
            prefix_lengths = np.minimum(
                shingles.sizes, shingles.sizes * (100 - percent) // 100 + 1
            )
            prefixes = shingles.keys[
                concat_ranges(shingles.offsets[:-1], prefix_lengths)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_shingles": shingles.sizes,
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(prefix_lengths), prefixes
                    ),
                    "point": _pack_count_vectors(shingles.count_vectors(N_GROUPS)),
                    "fine": shingles.fine_vectors(N_GROUPS),
                }
            )

    schema = "digest binary, n_shingles bigint, prefix array<bigint>, point binary, fine binary"
    return texts.select("digest", "text").mapInArrow(sketch_partition, schema)


def _pack_count_vectors(vectors: np.ndarray) -> pa.Array:
    """Serialize each count vector using the smallest integer type that fits its largest count."""
    dtypes = map(np.min_scalar_type, vectors.max(axis=1).tolist())
    return pa.array(
        [vector.astype(dtype).tobytes() for vector, dtype in zip(vectors, dtypes)],
        pa.binary(),
    )


def _unpack_count_vectors(packed: pa.Array) -> np.ndarray:
    return np.stack(
        [
            np.frombuffer(buffer, f"u{len(buffer) // N_GROUPS}")
            for buffer in to_bytes_array(packed)
        ]
    )


def _find_shared_prefix_cells(nodes: DataFrame) -> DataFrame:
    """Return ``(cell, node)`` for prefix shingles shared by more than one unique text."""
    postings = nodes.select(explode("prefix").alias("cell"), "node")
    shared_cells = materialize(
        postings.groupBy("cell").count().filter("count > 1").select("cell")
    )
    return materialize(postings.join(shared_cells.hint("shuffle_hash"), "cell"))


def _generate_candidate_edges(
    nodes: DataFrame, cells: DataFrame, percent: int, block_texts: int
) -> DataFrame:
    """Return spanning edges that connect all node pairs that share a cell and pass its R-tree filter."""
    tiles = assign_tiles(cells, "cell", "node", lit(1), block_texts)
    # Near-duplicates share many prefix shingles, so deduplicate tiles with the same members before searching.
    tile_members = tiles.groupBy("tile").agg(
        sort_array(collect_list(struct("side", "node"))).alias("members")
    )
    distinct_tiles = tile_members.select("members").distinct()
    tiles = distinct_tiles.select(xxhash64("members").alias("tile"), inline("members"))

    def connect_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            blocks = TileBlocks(batch)
            union_find = DisjointSets(batch["node"].to_numpy())
            forest = CountForest(_unpack_count_vectors(batch["point"]), blocks.offsets)
            fine_vectors = FineCountVectors(batch["fine"], N_GROUPS)
            for pairs in forest.surviving_pairs(
                blocks.left, blocks.right, percent, union_find.apart
            ):
                union_find.connect(*fine_vectors.surviving(*pairs, percent))
            yield union_find.edges()

    n_tiles = count("*").over(Window.partitionBy("node")).alias("n_tiles")
    points = tiles.select("*", n_tiles).join(nodes, "node")
    fine_col = when(col("n_tiles") <= _MAX_FINE_TILES, col("fine")).alias("fine")
    return by_tile(points.select("tile", "side", "node", "point", fine_col)).mapInArrow(
        connect_candidates, ROOTS_SCHEMA
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    cells: DataFrame,
    shingle_words: int,
    percent: int,
    block_texts: int,
) -> DataFrame:
    """Return, per node and tile, its verified ``n_links`` to other nodes' documents and its tile-local ``root``."""
    candidate_lookup = prepare_lookup(
        candidates.select("node", "digest").toDF("doc_id", "wanted_digest")
    )
    digest_matches = md5("text") == lower(F.hex("wanted_digest"))
    candidate_texts = (
        texts.drop("digest").join(candidate_lookup, "doc_id").filter(digest_matches)
    )
    candidate_texts = candidate_texts.select(
        col("doc_id").alias("node"), "text"
    ).dropDuplicates(["node"])
    weight = greatest("n_shingles", lit(_SHINGLES_PER_TEXT))
    tiles = assign_tiles(
        candidates, "root", "node", weight, block_texts * _SHINGLES_PER_TEXT, cells
    )
    tiles = tiles.select("tile", "side", "node", "n_copies").join(
        candidate_texts, "node"
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(iter_text_slices(batches), "tile"):
            overlaps = _ShingleOverlaps(batch["text"], shingle_words)
            blocks = TileBlocks(batch)
            forest = CountForest(overlaps.points, blocks.offsets)
            sizes = overlaps.sizes
            union_find = DisjointSets(batch["node"].to_numpy())
            n_copies = batch["n_copies"].to_numpy()
            n_links = np.zeros(len(batch), np.int64)
            for left, right in forest.surviving_pairs(
                blocks.left, blocks.right, percent
            ):
                is_match = meets_jaccard_threshold(
                    overlaps.of(left, right), sizes[left] + sizes[right], percent
                )
                left, right = left[is_match], right[is_match]
                np.add.at(n_links, left, n_copies[right])
                np.add.at(n_links, right, n_copies[left])
                union_find.connect(left, right)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "root": union_find.root_ids(),
                    "n_links": n_links,
                }
            )

    return by_tile(tiles).mapInArrow(
        verify_partition, f"{ROOTS_SCHEMA}, n_links bigint"
    )


class _ShingleOverlaps:
    """Exact intersection sizes and count vectors for the shingle sets of a batch of texts.

    A tile's texts are processed in chunks, since the intermediate arrays are many times their size.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        chunks = slices_by_size(pc.binary_length(texts).to_numpy(), _BYTES_AT_ONCE)
        parts = [ShingleSets.of(texts[chunk], shingle_words) for chunk in chunks]
        self.points = np.concatenate([part.count_vectors(N_GROUPS) for part in parts])
        self.sizes = np.concatenate([part.sizes for part in parts])
        keys = np.concatenate([part.keys for part in parts])
        keys.sort()
        self._elements = np.concatenate(
            [keys.searchsorted(part.keys).astype(np.uint32) for part in parts]
        )
        self._offsets = lengths_to_offsets(self.sizes)
        self._marked = np.zeros(len(keys), bool)

    def of(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return each pair's intersection size. Each left set is marked once, then probed by its right sets."""
        overlaps = np.zeros(len(left_rows), np.int64)
        order = np.argsort(left_rows, kind="stable")
        runs = run_offsets(left_rows[order])
        for start, stop in zip(runs[:-1], runs[1:]):
            row = left_rows[order[start]]
            pair_indices = order[start:stop]
            left_elements = self._elements[self._offsets[row] : self._offsets[row + 1]]
            self._marked[left_elements] = True
            for chunk in slices_by_size(
                self.sizes[right_rows[pair_indices]], _SHINGLES_AT_ONCE
            ):
                probe_rows = right_rows[pair_indices[chunk]]
                hits = self._marked.take(
                    self._elements[
                        concat_ranges(self._offsets[probe_rows], self.sizes[probe_rows])
                    ]
                )
                overlaps[pair_indices[chunk]] = run_sums(
                    hits, lengths_to_offsets(self.sizes[probe_rows])
                )
            self._marked[left_elements] = False
        return overlaps
