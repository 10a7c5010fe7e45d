"""A sharded join for keys that are as numerous as the words in a corpus.

One Spark row per word would be several times the size of the text. Instead, texts are partitioned
into *shards* of a few megabytes. Each shard pre-aggregates its keys and sends them, packed in binary
columns, to hash *buckets*; each bucket replies only for the relevant keys. Shards and buckets grow
in number with the corpus, not in size, and a hot key that occurs in a third of all texts costs its
bucket only one entry per shard.

The more buckets there are, the fewer keys share a packet. Above ``MAX_DIRECT_SHARDS`` shards,
packets are therefore routed through relays, which reduces each sender's fan-out to its square root.
This costs a second shuffle and does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tutorprep.llm.arrays import find_runs
from tutorprep.llm.staging import materialize
from tutorprep.operators.joins import keep_keys, lookup
from tutorprep.session import shuffle_partitions

SHARD_BYTES = 3 << 20
MAX_DIRECT_SHARDS = 1 << 15

_ROW_OVERHEAD_BYTES = 64
_PACKET_SCHEMA = "sender int, receiver int, keys binary, values binary"
_REPLY_DTYPES = (np.uint64, np.int64)


class BucketedKeys(NamedTuple):
    """Keys split into a bucket, which is implied by the routing, and a tag, which is transmitted."""

    buckets: np.ndarray
    tags: np.ndarray

    def take(self, indices: np.ndarray) -> BucketedKeys:
        return BucketedKeys(self.buckets[indices], self.tags[indices])

    def joined(self) -> np.ndarray:
        return self.tags.astype(np.uint64) ^ (self.buckets.astype(np.uint64) << 32)


def _encode_packets(
    sender: int, receivers: np.ndarray, tags: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Build one packet per receiver, with its tags and values serialized as raw bytes."""
    sort_keys = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts, _ = find_runs(sort_keys[order])
    bounds = np.append(starts, len(order))

    def to_binary_array(column: np.ndarray) -> pa.Array:
        offsets = (bounds * column.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(column[order].view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[order[starts]].astype(np.int32),
            "keys": to_binary_array(tags),
            "values": to_binary_array(values),
        }
    )


def _decode_packets(
    packets: pa.Table, dtypes: tuple[DTypeLike, DTypeLike]
) -> list[np.ndarray]:
    """Return the sender, tag and value of every entry in the packets."""
    tags = packets["keys"].to_pylist()
    values = packets["values"].to_pylist()
    counts = (
        np.array([len(packet) for packet in tags], np.int64)
        // np.dtype(dtypes[0]).itemsize
    )
    return [
        np.repeat(packets["sender"].to_numpy(), counts),
        np.frombuffer(b"".join(tags), dtypes[0]),
        np.frombuffer(b"".join(values), dtypes[1]),
    ]


class _PacketRouter(NamedTuple):
    """Routes tags and values of the given ``types`` over an address grid with ``width`` columns.

    An entry moves along its sender's column to a relay in its receiver's row, then along that row.
    It carries the one coordinate that cannot be derived from its packet. With a single column,
    packets are sent directly, without relays.
    """

    width: int
    types: tuple[DTypeLike, DTypeLike]

    def send(
        self, sender: int, receivers: np.ndarray, tags: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        tags, values = (
            array.astype(dtype) for array, dtype in zip((tags, values), self.types)
        )
        if self.width == 1:
            return _encode_packets(sender, receivers, tags, values)
        grid_cols = receivers % self.width
        relays = receivers - grid_cols + sender % self.width
        return _encode_packets(sender, relays, tags, self._labelled(values, grid_cols))

    def deliver(self, packets: DataFrame) -> DataFrame:
        def forward_packets(key, packets):
            address = key[0].as_py()
            senders, tags, values, grid_cols = self._open(packets)
            payload = self._labelled(values, senders // self.width)
            return _encode_packets(
                address, address - address % self.width + grid_cols, tags, payload
            )

        if self.width == 1:
            return packets
        return packets.groupBy("receiver").applyInArrow(forward_packets, _PACKET_SCHEMA)

    def receive(self, packets: pa.Table) -> list[np.ndarray]:
        """Return the original sender, tag and value of every entry."""
        if self.width == 1:
            return _decode_packets(packets, self.types)
        relays, tags, values, grid_rows = self._open(packets)
        return [grid_rows * self.width + relays % self.width, tags, values]

    @property
    def _labelled_type(self) -> np.dtype:
        return np.dtype([("value", self.types[1]), ("coordinate", np.uint16)])

    def _labelled(self, values: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        return np.asarray(np.rec.fromarrays([values, coordinates], self._labelled_type))

    def _open(self, packets: pa.Table) -> list[np.ndarray]:
        senders, tags, payload = _decode_packets(
            packets, (self.types[0], self._labelled_type)
        )
        return [senders, tags, payload["value"], payload["coordinate"].astype(np.int32)]


class Shard:
    """A task's view of one shard: its rows, and the buckets, tags and values of its replies."""

    def __init__(
        self,
        shard_id: int,
        rows: pa.Table,
        n_buckets: int,
        replies: list[np.ndarray] | None,
    ):
        self.number = shard_id
        self.rows = rows
        self._n_buckets = n_buckets
        self._replies = replies

    def keys(self, hashes: np.ndarray, tags: np.ndarray | None = None) -> BucketedKeys:
        """Bucket hashes by their upper 32 bits. ``tags`` defaults to the lower 32 bits."""
        buckets = ((hashes >> 32) * np.uint64(self._n_buckets) >> 32).astype(np.int32)
        return BucketedKeys(buckets, hashes.astype(np.uint32) if tags is None else tags)

    def replies_to(self, keys: BucketedKeys, default: int) -> np.ndarray:
        """Look up the reply for each key, falling back to ``default`` if there is none."""
        buckets, tags, values = self._replies
        if not len(values):
            return np.full(len(keys.tags), default, np.int64)
        reply_keys = BucketedKeys(buckets, tags).joined()
        query_keys = keys.joined()
        order = np.argsort(reply_keys)
        indices = order[
            np.searchsorted(reply_keys[order], query_keys).clip(max=len(reply_keys) - 1)
        ]
        return np.where(reply_keys[indices] == query_keys, values[indices], default)


def _total_bytes() -> Column:
    return F.sum(
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )


def apply_once_per_hot_key(
    texts: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, processing one row per hot key and copying its result to the duplicates.

    A hot key is a set of identical rows larger than a shard, which hash partitioning cannot split.
    ``transform`` must return one row per input row and pass through the extra ``crowd`` column,
    which identifies the hot key.
    """
    keyed = texts.withColumn("key", xxhash64(*texts.columns))
    key_sizes = keyed.groupBy("key").agg(
        _total_bytes().alias("bytes"), count("*").alias("n_rows")
    )
    hot_keys = materialize(
        key_sizes.filter((col("bytes") > SHARD_BYTES) & (col("n_rows") > 1)), "heavy"
    )
    if hot_keys.isEmpty():
        return transform(texts.withColumn("crowd", lit(None).cast("long"))).drop(
            "crowd"
        )

    hot_rows = keep_keys(keyed, "key", hot_keys).drop("key").distinct()
    hot_rows = materialize(
        hot_rows.withColumn("crowd", monotonically_increasing_id()), "crowds"
    )
    flagged = lookup(texts, hot_rows, texts.columns, match_nulls=True)
    is_cold = col("crowd").isNull()
    results = materialize(
        transform(flagged.filter(is_cold).union(hot_rows)), "once-per-crowd"
    )
    hot_results = lookup(
        flagged.filter(~is_cold).select("crowd"), results, ["crowd"], "inner"
    )
    return results.filter(is_cold).unionByName(hot_results).drop("crowd")


class ShardedTable:
    """A table with a ``text`` column, hash-partitioned into shards of roughly equal size.

    Identical rows share a shard; see ``apply_once_per_hot_key`` for heavily duplicated tables.
    """

    def __init__(self, texts: DataFrame):
        total_bytes = texts.agg(_total_bytes()).first()[0] or 0
        self.count = max(
            math.ceil(total_bytes / SHARD_BYTES), shuffle_partitions(texts.sparkSession)
        )
        self._width = (
            math.isqrt(self.count) + 1 if self.count > MAX_DIRECT_SHARDS else 1
        )
        shard_id = pmod(xxhash64(*texts.columns), lit(self.count)).cast("int")
        self._lots = texts.withColumn("lot", shard_id).groupBy("lot")

    def visit(
        self,
        func: Callable[[Shard], pa.Table],
        schema: str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every shard, cogrouped with any ``replies`` from an earlier exchange."""
        n_shards = self.count
        reply_router = _PacketRouter(self._width, _REPLY_DTYPES)
        if replies is None:
            return self._lots.applyInArrow(
                lambda key, rows: func(Shard(key[0].as_py(), rows, n_shards, None)),
                schema,
            )
        return self._lots.cogroup(replies.groupBy("receiver")).applyInArrow(
            lambda key, rows, packets: func(
                Shard(key[0].as_py(), rows, n_shards, reply_router.receive(packets))
            ),
            schema,
        )

    def exchange(
        self,
        map_fn: Callable[[Shard], tuple[BucketedKeys, np.ndarray]],
        reduce_fn: Callable[
            [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
        ],
        dtypes: tuple[type, type],
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle the keys of all shards to their buckets and return the materialized replies.

        ``map_fn`` returns a shard's keys and one value per key; ``dtypes`` gives the tag and value
        types. ``reduce_fn`` receives a bucket's values sorted by key, with the start and length of
        each key's run. For every value, it returns whether to reply to the sender, and the reply.
        """
        request_router = _PacketRouter(self._width, dtypes)
        reply_router = _PacketRouter(self._width, _REPLY_DTYPES)

        def map_shard(shard: Shard) -> pa.Table:
            keys, values = map_fn(shard)
            return request_router.send(shard.number, keys.buckets, keys.tags, values)

        def reduce_bucket(key, packets):
            senders, tags, values = request_router.receive(packets)
            order = np.argsort(tags)
            reply_mask, results = reduce_fn(values[order], *find_runs(tags[order]))
            selected = order[reply_mask]
            return reply_router.send(
                key[0].as_py(), senders[selected], tags[selected], results[reply_mask]
            )

        buckets = request_router.deliver(
            self.visit(map_shard, _PACKET_SCHEMA, replies)
        ).groupBy("receiver")
        return materialize(
            reply_router.deliver(buckets.applyInArrow(reduce_bucket, _PACKET_SCHEMA)),
            "replies",
        )
