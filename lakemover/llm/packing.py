"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, batched, chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemover.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges
from lakemover.llm.bin_completion import solve_bin_packing
from lakemover.llm.columns import PassthroughColumns, text_or_empty
from lakemover.llm.tasks import Columns, map_blocks, map_groups
from lakemover.llm.words import TokenCache, EncodedWords
from lakemover.operators.frames import stage, union_all

# Irregularly spaced text used to detect whether a tokenizer's ids depend on the whitespace between words.
_PROBE_TEXT = " It's  a\tprobe ,\n\n12 3 .\x0b\x0c\r. e \u0301 "

# Minimum search budget per shard, regardless of how few chunks it has.
_MIN_SEARCH_STEPS = 100_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids)`. `ids` holds little-endian unsigned 32-bit integers, and
    `start` is the chunk's token offset in the document. A null or empty text yields only `end_id`. Every row
    is treated as a document, including duplicates and rows with a null `doc_id`. No other column is read.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(tokenizer_path)
    )

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = broadcast_encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        row_index = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_lengths = np.minimum(
            capacity, doc_lengths[row_index] - chunk_index * capacity
        )
        yield {
            "doc_id": batch["doc_id"].take(row_index),
            "piece": chunk_index,
            "start": chunk_index * capacity,
            "length": chunk_lengths,
            "ids": pack_binary(ids, lengths_to_offsets(chunk_lengths)),
        }

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_blocks(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 4096,
    shard_sequences: int = 512,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Bin-pack chunks by `length`, adding a `sequence_id` and the `offset` within that sequence to every row.

    Chunks are hash-partitioned into shards of about `shard_sequences` sequences, each packed by bin
    completion. The chunks from each shard's least-filled sequence are then repacked in the same way,
    which avoids leaving one partially filled sequence per shard. The search is bounded by
    `steps_per_piece`, and its result is never worse than best fit.

    Chunks of equal length are assigned in arbitrary order, and duplicate rows are all packed. A length
    that is null or outside 1 to `capacity` raises `ValueError`. Other columns pass through, nulls included,
    and existing columns with the output names are overwritten.
    """
    if shard_sequences < 4:
        raise ValueError("shard_sequences must be 4 or more")
    passthrough = PassthroughColumns(chunks, "length")
    indexed = stage(
        passthrough.rows.withColumn("item", F.monotonically_increasing_id()),
        unfit=F.count_if(
            ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
        ),
        tokens=F.sum(F.when(F.col("length") < capacity, F.col("length"))),
    )
    if indexed.measures["unfit"]:
        raise ValueError(
            f"{indexed.measures['unfit']} pieces have no length from 1 to {capacity}"
        )

    # Use the id of a sequence's first item as its sequence id, so shards need no coordination.
    full_chunk_columns = {
        "sequence_id": F.col("item"),
        "offset": F.lit(0).cast("long"),
        "loose": F.lit(False),
    }
    results = [
        indexed.rows.filter(F.col("length") == capacity).withColumns(full_chunk_columns)
    ]
    pending = indexed.rows.filter(F.col("length") < capacity)
    pending_tokens = indexed.measures["tokens"]
    for iteration in count():
        if not pending_tokens:
            break
        n_shards = math.ceil(pending_tokens / (capacity * shard_sequences))
        pack_shard = partial(
            _pack_shard,
            capacity=capacity,
            steps_per_piece=steps_per_piece,
            is_last=n_shards == 1,
        )
        shards = pending.withColumn(
            "shard", F.pmod(F.xxhash64("item", F.lit(iteration)), F.lit(n_shards))
        ).groupBy("shard")
        packed = stage(
            map_groups(shards, pack_shard, results[0].schema.toNullable().toDDL()),
            tokens=F.sum(F.when(F.col("loose"), F.col("length"))),
        )
        results.append(packed.rows.filter(~F.col("loose")))
        pending = packed.rows.filter("loose").drop(*full_chunk_columns)
        pending_tokens = packed.measures["tokens"]
    return passthrough.restore(
        union_all(results), sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into `(sequence_id, ids, doc_ids, offsets)`, with each chunk's start offset."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _Encoder:
    """Tokenizer wrapper that encodes each distinct word only once if the tokenizer ignores whitespace."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._cache = TokenCache()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_tokens, *word_tokens = self._encode_each(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self._drops_whitespace = text_tokens == list(chain(*word_tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        if self._drops_whitespace:
            return self._cache.ids(EncodedWords.split(texts), self._encode_words)
        return self._cache.ids(
            EncodedWords.of(texts, np.arange(len(texts) + 1)), self._encode_each
        )

    def _encode_each(self, texts: Sequence[str]) -> Iterator[list[int]]:
        return (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )

    def _encode_words(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Encode each batch of words as one text, then split the token ids by word offset.

        Batching amortises the per-call overhead, which is about the cost of encoding one word.
        """
        for batch in batched(words, 128):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids, token_starts = encoding.ids, [start for start, _ in encoding.offsets]
            word_starts = accumulate((len(word) + 1 for word in batch), initial=0)
            for start_index, end_index in pairwise(
                bisect_left(token_starts, start) for start in word_starts
            ):
                yield ids[start_index:end_index]


def _pack_shard(
    shard: pa.Table, capacity: int, steps_per_piece: int, is_last: bool
) -> Columns:
    shard = shard.sort_by("item")
    lengths = shard["length"].to_numpy().tolist()
    item_ids = shard["item"].to_numpy()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    bins = sorted(
        solve_bin_packing(
            lengths, capacity, max(_MIN_SEARCH_STEPS, steps_per_piece * len(lengths))
        ),
        key=sum,
    )
    row_order = np.array([rows_by_length[length].pop() for length in chain(*bins)])
    bin_sizes = np.array([len(bin_items) for bin_items in bins])
    bin_starts = np.repeat(lengths_to_offsets(bin_sizes)[:-1], bin_sizes)
    token_offsets = lengths_to_offsets(np.array(lengths)[row_order])
    return {
        **dict(zip(shard.column_names, shard.take(row_order).columns)),
        "sequence_id": item_ids[row_order[bin_starts]],
        "offset": token_offsets[:-1] - token_offsets[bin_starts],
        "loose": (bin_starts == 0) & (not is_last and sum(bins[0]) < capacity),
    }
