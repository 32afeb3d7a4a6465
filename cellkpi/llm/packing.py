"""Pack documents into training sequences using best-fit decreasing vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of its
pieces' squared lengths). Pieces are placed longest first, each into the best-fitting sequence that
has enough capacity in all three dimensions.

Pieces are sorted by length and assigned round-robin to groups of bounded size, which are packed in
parallel. This gives every group the same length distribution, even if many documents are alike.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellkpi.llm.documents import map_texts, unused_column_name
from cellkpi.llm.text_arrays import lengths_to_offsets, offsets_to_row_indices
from cellkpi.llm.tokenizing import Encoder, make_worker_loader
from cellkpi.operators.ordering import number_rows
from cellkpi.runtime.partitions import choose_task_count
from cellkpi.runtime.workspace import stage

GROUPS_PER_TASK = (1, 100)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic for choosing among sequences a piece fits in.

    ``max_attention`` defaults to the cost of one full-length piece. ``weights`` scale the three
    normalised capacities. The ``norm`` rule minimises the weighted capacity left after placement;
    ``dot`` maximises the cosine similarity between weighted free capacity and the piece's demand.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"
    pieces_per_group: int = 32_768

    def __post_init__(self):
        if min(self.capacity) < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                "Capacities must be positive, and the rule is 'norm' or 'dot'."
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The token, document and attention cost limits of a sequence."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.max_tokens, math.isqrt(self.capacity[2]))


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise documents and split those too long for one sequence.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` within the document, ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter
    than the maximum. Each document ends with ``eos_id``, so a null or empty text yields a single
    one-token piece. Duplicate rows and rows with a null id are processed like any other.
    """
    get_encoder = make_worker_loader(docs.sparkSession, tokenizer, Encoder)
    max_length = config.longest_piece

    def tokenize_and_split(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = get_encoder().encode(texts, eos_id)
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_length))
        row_indices = offsets_to_row_indices(piece_offsets)
        pieces_after = piece_offsets[row_indices + 1] - np.arange(len(row_indices)) - 1
        bounds = np.concatenate(
            [[0], offsets[row_indices + 1] - pieces_after * max_length]
        )
        buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))]
        id_bytes = pa.Array.from_buffers(pa.large_binary(), len(row_indices), buffers)
        return [
            np.diff(bounds)[piece_offsets[:-1]],
            pa.ListArray.from_arrays(piece_offsets, id_bytes),
        ]

    split_df = map_texts(
        docs, tokenize_and_split, "first long, pieces array<binary>", ["doc_id"]
    )
    return split_df.select(
        "doc_id", "first", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        F.greatest(F.lit(0), F.col("first") + (F.col("piece") - 1) * max_length).alias(
            "start"
        ),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are passed through,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Equal-length pieces
    are placed in descending id order, and ties between sequences go to the oldest. Fails if a
    length is null, below 1 or too large for an empty sequence.
    """
    pieces = pieces.drop("sequence_id", "offset")
    payload_col = unused_column_name(pieces)
    sort_cols = ["length", "doc_id", "piece", "serial"]
    row_id = F.monotonically_increasing_id().alias("serial")
    staged_df = stage(
        pieces.select(*sort_cols[:-1], row_id, F.struct("*").alias(payload_col))
    )
    num_pieces = staged_df.count()
    num_groups = max(1, math.ceil(num_pieces / config.pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("rank", "descending")])
        first_pieces, offsets = best_fit(
            group["length"].fill_null(0).to_numpy(), config
        )
        columns = [group[payload_col], group["rank"].take(first_pieces), offsets]
        return pa.table(columns, [payload_col, "sequence_id", "offset"])

    schema = (
        StructType([staged_df.schema[payload_col]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        number_rows(staged_df, sort_cols, "rank", at_most=num_pieces)
        .withColumn("group", (F.col("rank") % num_groups).cast("int"))
        .repartitionById(
            choose_task_count(pieces.sparkSession, num_groups, GROUPS_PER_TASK), "group"
        )
        .groupBy("group")
        .applyInArrow(pack_group, schema)
        .select(f"{payload_col}.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


def best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing on the pieces in the given order.

    Returns, for each piece, the index of the first piece in its sequence and its own token offset.
    """
    if ((lengths < 1) | (lengths > config.longest_piece)).any():
        raise ValueError(f"Pieces must have 1 to {config.longest_piece} tokens.")
    lengths = lengths.astype(np.int64)
    capacity = np.array(config.capacity)[:, None]
    scale = np.array(config.weights)[:, None] / capacity
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)[:, :, None]
    first_pieces = np.arange(len(lengths))
    offsets = np.zeros_like(lengths)
    remaining = np.empty((3, len(lengths)), np.int64)
    bins = []
    for piece in np.flatnonzero(lengths < config.max_tokens):
        demand = demands[piece]
        (candidates,) = (remaining[0, : len(bins)] >= demand[0]).nonzero()
        free = remaining.take(candidates, axis=1)
        fits = (free >= demand).all(axis=0)
        if fits.any():
            costs = _placement_cost(free * scale, demand * scale, config.rule)
            bin_idx = candidates[np.where(fits, costs, np.inf).argmin()]
        else:
            bin_idx = len(bins)
            bins.append(piece)
            remaining[:, bin_idx] = capacity[:, 0]
        first_pieces[piece], offsets[piece] = (
            bins[bin_idx],
            config.max_tokens - remaining[0, bin_idx],
        )
        remaining[:, bin_idx] -= demand[:, 0]
    return first_pieces, offsets


def _placement_cost(free: np.ndarray, demand: np.ndarray, rule: str) -> np.ndarray:
    if rule == "norm":
        return np.square(free - demand).sum(axis=0)
    return -(free * demand).sum(axis=0) / np.linalg.norm(free, axis=0)
