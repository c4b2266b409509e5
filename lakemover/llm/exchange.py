"""Look up billions of hashes across the corpus using two shuffles of packed arrays.

A corpus has about as many n-grams as words, so one row per n-gram would be several times the size of the
text. Instead, each block of documents sends one *request* per distinct hash. Requests are packed into arrays
and shuffled to the shard that owns their hash range, and the shard's *replies* are shuffled back to the
block. This limits skew: a hot hash reaches its shard once per block rather than once per document.
"""

from __future__ import annotations

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.llm.arrays import pack_binary, concat_ranges, find_runs, unpack_binary
from lakemover.llm.columns import text_or_empty
from lakemover.llm.tasks import Columns, map_blocks, map_groups
from lakemover.operators.joins import get_shuffle_partitions

# Target number of corpus bytes per shard.
SHARD_TEXT_BYTES = 8 << 20

Arrays = Mapping[str, np.ndarray]


class HashExchange(ABC):
    """Base class for a three-step hash lookup. `question` and `reply` map request and reply fields to NumPy dtypes."""

    question: Mapping[str, str]
    reply: Mapping[str, str]
    result_schema: str

    # Whether to byte-transpose each cell (packed row): all first bytes, then all second bytes, and so on. The
    # high bytes of ids, positions and sorted hashes then form long runs that compress well in the shuffle.
    by_byte = False

    @abstractmethod
    def ask(self, docs: pa.RecordBatch) -> Iterator[tuple[Arrays, object]]:
        """Yield requests sorted by `hash` and the state for `finish`, once per block or sub-block."""

    @abstractmethod
    def answer(self, requests: Arrays) -> Arrays:
        """Return a shard's replies, each tagged with its destination `block`.

        Requests arrive sorted by hash, each with its `block` and its `number` within that block.
        """

    @abstractmethod
    def finish(self, state: object, replies: Arrays) -> Columns:
        """Build a block's result rows from its state and replies."""

    def run(self, docs: DataFrame) -> DataFrame:
        """Run the exchange over the `doc_id` and `text` of all documents."""
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return self.run_on(
            docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
            text_bytes,
        )

    def run_on(self, docs: DataFrame, total_bytes: int) -> DataFrame:
        """Run the exchange, sharded for `total_bytes`. `ask` receives all columns, including `doc_id` and `text`."""
        num_shards = max(
            2 * get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_bytes / SHARD_TEXT_BYTES),
        )
        # Sort so that a retried task produces the same block boundaries and ids regardless of input order.
        sorted_df = docs.sortWithinPartitions("doc_id", "text").withColumn(
            "row", F.monotonically_increasing_id()
        )
        requests_df = map_blocks(
            sorted_df,
            partial(self._send, num_shards),
            _build_cell_schema("shard int, first long", self.question),
        )
        replies_df = map_groups(
            requests_df.groupBy("shard"),
            self._reply,
            _build_cell_schema("", self.reply),
        )
        return map_groups(
            replies_df.groupBy("block"), self._receive, self.result_schema
        )

    def _send(self, num_shards: int, docs: pa.RecordBatch) -> Iterator[Columns]:
        for block_id, (requests, state) in enumerate(
            self.ask(docs), start=docs["row"][0].as_py()
        ):
            shard_ids = ((requests["hash"] >> 32) * np.uint64(num_shards) >> 32).astype(
                np.int32
            )
            starts, _ = find_runs(shard_ids)
            # Send the block state in a trailing cell that contains no requests.
            offsets = np.append(starts, [len(shard_ids)] * 2)
            yield {
                "shard": np.append(
                    shard_ids[starts],
                    (TaskContext.get().partitionId() + block_id) % num_shards,
                ),
                "first": offsets[:-1],
                "block": np.full(len(starts) + 1, block_id),
                "memo": [None] * len(starts) + [pickle.dumps(state)],
                **self._packed(requests, self.question, offsets),
            }

    def _reply(self, cells: pa.Table) -> Columns:
        _, offsets = unpack_binary(cells["hash"], np.uint64)
        requests = {
            **self._unpacked(cells, self.question),
            "block": np.repeat(cells["block"].to_numpy(), np.diff(offsets)),
            "number": concat_ranges(cells["first"].to_numpy(), np.diff(offsets)),
        }
        replies = self.answer(take(requests, np.argsort(requests["hash"])))
        replies = take(replies, np.argsort(replies["block"], kind="stable"))
        starts, _ = find_runs(replies["block"])
        states = cells.select(["block", "memo"]).drop_null()
        offsets = np.append(starts, [len(replies["block"])] * (len(states) + 1))
        return {
            "block": np.append(replies["block"][starts], states["block"].to_numpy()),
            "memo": [None] * len(starts) + states["memo"].to_pylist(),
            **self._packed(replies, self.reply, offsets),
        }

    def _receive(self, cells: pa.Table) -> Columns:
        return self.finish(
            pickle.loads(cells["memo"].drop_null()[0].as_py()),
            self._unpacked(cells, self.reply),
        )

    def _packed(
        self, arrays: Arrays, dtypes: Mapping[str, str], offsets: np.ndarray
    ) -> Columns:
        columns = {}
        for name, dtype in dtypes.items():
            values = arrays[name].astype(dtype, copy=False)
            columns[name] = pack_binary(
                (
                    _transpose_bytes(values, offsets, (-1, values.itemsize))
                    if self.by_byte
                    else values
                ),
                offsets,
            )
        return columns

    def _unpacked(self, cells: pa.Table, dtypes: Mapping[str, str]) -> Arrays:
        arrays = {}
        for name, dtype in dtypes.items():
            values, offsets = unpack_binary(cells[name], dtype)
            arrays[name] = (
                _transpose_bytes(values, offsets, (values.itemsize, -1))
                if self.by_byte
                else values
            )
        return arrays


def take(arrays: Arrays, indexer: np.ndarray) -> dict[str, np.ndarray]:
    """Select the same rows from each array, by index or boolean mask."""
    return {name: values[indexer] for name, values in arrays.items()}


def _build_cell_schema(routing_ddl: str, dtypes: Mapping[str, str]) -> str:
    return ", ".join(
        filter(
            None,
            [
                routing_ddl,
                "block long, memo binary",
                *[f"`{name}` binary" for name in dtypes],
            ],
        )
    )


def _transpose_bytes(
    values: np.ndarray, offsets: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """View each segment of `values` as a byte matrix of the given shape and transpose it."""
    raw_bytes = np.ascontiguousarray(values).view(np.uint8)
    result = np.empty_like(raw_bytes)
    for start, end in pairwise(np.unique(offsets * values.itemsize).tolist()):
        result[start:end].reshape(shape[::-1])[:] = (
            raw_bytes[start:end].reshape(shape).T
        )
    return result.view(values.dtype)
