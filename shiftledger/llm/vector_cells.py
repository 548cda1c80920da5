"""Per-batch and per-cell operations for near-duplicate embedding search over an inverted file (IVF) index.

A cell of an inverted list has one row per member and one per probe (an item that queries the list). Each row has
`is_member`, `item` and the item's `lists`, with its assigned list first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftledger.llm.linking import count_links_in_chunks
from shiftledger.llm.quantizer import Quantizer, split_into_chunks

INDEX_ENTRIES_SCHEMA = (
    "lists ARRAY<INT>, code BINARY, error FLOAT, rounded BINARY, is_central BOOLEAN"
)
SHORTLIST_SCHEMA = "cell BIGINT, is_member BOOLEAN, item BIGINT"
TRUE_LINKS_SCHEMA = "query BIGINT, n_probes BIGINT, n_links BIGINT"

_ROUNDING_TOLERANCE = 1e-4
_INT8_MAX = 127


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalised rows."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantize_to_int8(vectors: np.ndarray) -> np.ndarray:
    """Quantize each vector to int8, keeping its direction but not its magnitude."""
    return np.rint(
        vectors * (_INT8_MAX / np.abs(vectors).max(axis=1, keepdims=True))
    ).astype(np.int8)


def from_bytes(quantized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dequantize `quantize_to_int8` output to unit vectors, each with an upper bound on its reconstruction error."""
    vectors = quantized.astype(np.float32)
    norms = np.linalg.norm(vectors, axis=1)
    sines = 0.5 * math.sqrt(vectors.shape[1]) / norms
    return vectors / norms[:, None], np.where(
        sines < 1, np.arcsin(np.minimum(sines, 1)), 2
    )


def build_index_entries(
    vectors: pa.ListArray, quantizer: Quantizer, n_probes: int, threshold: float
) -> dict[str, object]:
    """Build the `INDEX_ENTRIES_SCHEMA` columns for a batch of vectors.

    `is_central` marks vectors within half the threshold angle of their assigned list's centroid.
    """
    unit_vectors = normalize_vectors(vectors)
    lists = quantizer.nearest_lists(unit_vectors, n_probes).astype(np.int32)
    codes, errors = quantizer.encode(unit_vectors, lists[:, 0])
    centroids = quantizer.centroids[lists[:, 0]]
    cos_half_angle = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    return {
        "lists": pa.ListArray.from_arrays(
            np.arange(len(unit_vectors) + 1) * n_probes, lists.ravel()
        ),
        "code": [code.tobytes() for code in codes],
        "error": errors,
        "rounded": [row.tobytes() for row in quantize_to_int8(unit_vectors)],
        "is_central": (unit_vectors * centroids).sum(axis=1)
        > cos_half_angle * np.linalg.norm(centroids, axis=1),
    }


def count_ground_truth_links(
    batches: Iterable[pa.RecordBatch],
    queries: np.ndarray,
    query_hashes: np.ndarray,
    quantizer: Quantizer,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Count links between unit `queries` and every `vector` by brute force, yielding `TRUE_LINKS_SCHEMA` batches.

    Counts are grouped by query and by the number of probes needed to find the link. Self-matches, where a vector's
    `hash` equals the query's entry in `query_hashes`, are excluded.
    """
    query_ranks = quantizer.list_places(queries)
    assigned_lists = query_ranks.argmin(axis=1)
    stride = len(quantizer.centroids) + 1
    for batch in filter(len, batches):
        for chunk in split_into_chunks(
            np.arange(len(batch)), max(len(queries), stride)
        ):
            block = batch.slice(chunk[0], len(chunk))
            unit_vectors = normalize_vectors(block["vector"])
            is_link = (
                unit_vectors.astype(np.float32) @ queries.T
                >= threshold - _ROUNDING_TOLERANCE
            )
            is_link &= block["hash"].to_numpy()[:, None] != query_hashes
            has_link = is_link.any(axis=1)
            if has_link.any():
                match_ranks, (row, query) = quantizer.list_places(
                    unit_vectors[has_link]
                ), np.nonzero(is_link[has_link])
                n_probes = np.minimum(
                    query_ranks[query, match_ranks.argmin(axis=1)[row]],
                    match_ranks[row, assigned_lists[query]],
                )
                keys, counts = np.unique(query * stride + n_probes, return_counts=True)
                yield pa.record_batch(
                    {
                        "query": keys // stride,
                        "n_probes": keys % stride,
                        "n_links": counts,
                    }
                )


def shortlist_candidates(
    cell: pa.RecordBatch, quantizer: Quantizer, threshold: float
) -> pa.RecordBatch:
    """Return rows that may have a link in this cell as `SHORTLIST_SCHEMA`, pruning by codes, then by int8 vectors."""
    is_candidate, (members, probes) = np.zeros(
        len(cell), bool
    ), _split_members_and_probes(cell)
    if len(members) and len(probes):
        vectors, error_bounds = from_bytes(_binary_to_matrix(cell["rounded"], np.int8))
        codes = _binary_to_matrix(cell["code"].take(members), np.uint8)
        errors = cell["error"].take(members).to_numpy()
        list_id = cell["lists"][members[0]][0].as_py()
        for chunk, pair_mask in _iter_comparison_batches(cell, members, probes):
            radii = cosine_to_distance(threshold) + error_bounds[chunk]
            distances = quantizer.code_distances(vectors[chunk], list_id, codes)
            is_close = pair_mask & (
                distances <= (radii + errors[:, None]) ** 2 + _ROUNDING_TOLERANCE
            )

            rows = is_close.any(axis=1)
            columns = is_close.any(axis=0)
            a = members[rows]
            b = chunk[columns]
            is_close = is_close[rows][:, columns]
            is_close &= (
                2 - 2 * vectors[a] @ vectors[b].T
                <= (radii[columns] + error_bounds[a, None]) ** 2 + _ROUNDING_TOLERANCE
            )
            is_candidate[a[is_close.any(axis=1)]] = is_candidate[
                b[is_close.any(axis=0)]
            ] = True
    return cell.select(["cell", "is_member", "item"]).filter(is_candidate)


def rerank(cell: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Count the links in a cell using exact cosine similarity. Rows must have `vector` and `n_copies`."""
    members, probes = _split_members_and_probes(cell)
    member_vectors = _rescale_vectors(cell["vector"].take(members))
    member_norms = np.linalg.norm(member_vectors, axis=1)

    def iter_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk, pair_mask in _iter_comparison_batches(cell, members, probes):
            queries = _rescale_vectors(cell["vector"].take(chunk))
            cosines = (
                member_vectors
                @ queries.T
                / np.outer(member_norms, np.linalg.norm(queries, axis=1))
            )
            member_idx, probe_idx = np.nonzero(pair_mask & (cosines >= threshold))
            yield members[member_idx], chunk[probe_idx]

    return count_links_in_chunks(
        cell["item"].to_numpy(), cell["n_copies"].to_numpy(), iter_links()
    )


def _split_members_and_probes(cell: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    is_member = cell["is_member"].to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_member), np.flatnonzero(~is_member)


def _iter_comparison_batches(
    cell: pa.RecordBatch, members: np.ndarray, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks of probes, each with a member-by-probe mask of the pairs to count in this cell.

    Two items that probe each other's lists are compared twice. To deduplicate the pair, it is counted only where
    the smaller `item` is the probe.
    """
    items = cell["item"].to_numpy()
    assigned_lists = pc.list_element(cell["lists"], 0).to_numpy()
    member_lists = (
        cell["lists"].take(members).flatten().to_numpy().reshape(len(members), -1)
    )
    for chunk in split_into_chunks(probes, len(members)):
        unique_lists, inverse = np.unique(assigned_lists[chunk], return_inverse=True)
        column_by_list = np.full(
            max(member_lists.max(), unique_lists[-1]) + 1, len(unique_lists)
        )
        column_by_list[unique_lists] = np.arange(len(unique_lists))
        is_probed = np.zeros((len(members), len(unique_lists) + 1), bool)
        np.put_along_axis(is_probed, column_by_list[member_lists], True, axis=1)
        yield chunk, ~is_probed[:, inverse] | (items[chunk] < items[members, None])


def _binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return float64 rows, each scaled by a power of two to avoid overflow when squared. Cosines are unchanged."""
    matrix = (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
