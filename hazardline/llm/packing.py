"""Pack documents into fixed-length training sequences with minimal padding and balanced compute cost.

With attention masked at document boundaries, a piece of n tokens costs ``n + n * n / break_even``. The corpus is
hash-partitioned into pools of a few megabytes, and each pool allocates the minimum number of sequences for its tokens.
Documents are assigned greedily, longest first, to the lowest-cost sequence with enough free space. A document that
fits in no sequence is split to fill the one with the most free space, so padding per pool is less than one sequence.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from hazardline.llm.corpus import assign_hash_blocks, deduplicate_by_id
from hazardline.llm.tokenization import ID_TYPE, Encoder

POOL_BYTES = 4 << 20

_PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, "
    "ids binary"
)


@dataclass(frozen=True)
class Packer:
    """Greedy sequence packer that balances compute cost.

    ``break_even`` is the length at which attention costs as much as the rest of the model, about six times the
    hidden size.
    """

    capacity: int = 2048
    break_even: float = 4096

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length + length * length / self.break_even

    def place(self, lengths: Iterable[int]) -> np.ndarray:
        """Pack documents of the given lengths and return sorted (sequence, offset, document, start, length) rows.

        Ties are broken by the lower document index and the lower sequence index.
        """
        pending = [
            (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
        ]
        heapify(pending)
        n_sequences = -(
            sum(neg_length for neg_length, _, _ in pending) // self.capacity
        )
        # Piece lengths never increase, so a sequence that fits one piece stays eligible until it is used.
        cost_heap = [(0.0, seq_idx, self.capacity) for seq_idx in range(n_sequences)]
        free_space_heap, placements = [], []
        while pending:
            neg_length, doc_idx, start = heappop(pending)
            length = -neg_length
            while free_space_heap and (
                -free_space_heap[0][0] >= length or not cost_heap
            ):
                neg_free_space, seq_idx, cost = heappop(free_space_heap)
                heappush(cost_heap, (cost, seq_idx, -neg_free_space))
            cost, seq_idx, free_space = heappop(cost_heap)
            piece_length = min(length, free_space)
            placements.append(
                (seq_idx, self.capacity - free_space, doc_idx, start, piece_length)
            )
            if piece_length < free_space:
                heappush(
                    free_space_heap,
                    (
                        piece_length - free_space,
                        seq_idx,
                        cost + self.cost(piece_length),
                    ),
                )
            if piece_length < length:
                heappush(
                    pending, (piece_length - length, doc_idx, start + piece_length)
                )
        return np.array(sorted(placements), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    packer: Packer = Packer(),
    copies: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences. Return one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, placed at ``offset`` in its
    sequence. ``ids`` holds its token ids as little-endian 32-bit integers. Null or empty text encodes to just
    ``end_id``. ``copies`` optionally names a column with each document's repeat count, where null drops the document;
    ``copy`` is the 0-based copy index. The result is independent of input partitioning and row order. Sequence ids
    are unique but not consecutive.
    """
    encoder = encoder.shared(docs.sparkSession)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("copy", "ascending")])
        ids, bounds = encoder.encode(pool["text"], end_id)
        seq_idx, offset, doc_idx, start, length = packer.place(
            np.diff(bounds).tolist()
        ).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_idx),
                "copy": pool["copy"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": np.diff(bounds)[doc_idx],
                "sequence_id": (pool["block"][0].as_py() << 32) + seq_idx,
                "offset": offset,
                "cost": packer.cost(length),
                "ids": to_binary_array(
                    ids[concat_ranges(bounds[doc_idx] + start, length)],
                    sizes_to_offsets(length),
                ),
            }
        )

    copy_count = (F.col(copies) if copies else F.lit(1)).cast("long").alias("copies")
    texts = (
        deduplicate_by_id(docs.select("doc_id", "text", copy_count))
        .filter("copies > 0")
        .selectExpr(
            "bigint(doc_id) AS doc_id",
            "ifnull(text, '') AS text",
            "explode(sequence(0L, copies - 1)) AS copy",
        )
    )
    pools, _ = assign_hash_blocks(texts, pool_bytes, ("doc_id", "copy"))
    return (
        pools.withColumn("text", F.make_valid_utf8("text"))
        .groupBy("block")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, packer: Packer = Packer()
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, piece ``lengths`` for the attention mask, and total ``cost``."""
    padding = F.lit(np.full(packer.capacity, pad_id, ID_TYPE).tobytes())
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"),
            F.expr("sum(cost) AS cost"),
        )
        .select(
            "sequence_id",
            F.substring(
                F.concat(token_ids, padding), 1, packer.capacity * ID_TYPE.itemsize
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
            "cost",
        )
    )
