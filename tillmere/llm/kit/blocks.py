"""Checkpointed document blocks with a request/response shuffle for corpus-wide lookups.

Each block hash-partitions its request records, such as passage digests, across shards. A shard therefore
receives all records for its keys and returns one response per record. Blocks deduplicate keys before
sending, which limits a hot key to one record per block. Blocks and responses are checkpointed to shared
storage and all intermediate steps are deterministic, so any task can be retried safely.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmere.llm.kit.arrays import assign_buckets, hash_rows
from tillmere.llm.kit.frames import (
    store,
    checkpoint_with_metrics,
    unwrap_documents,
    use_small_batches,
)
from tillmere.llm.kit.packets import (
    FAN_OUT,
    PACKET_SCHEMA,
    Records,
    Route,
    pack,
    decode_packets,
    unpack,
)
from tillmere.llm.kit.texts import estimate_row_bytes, iter_slices

# Spark config keys that override the defaults. They affect partitioning only, never results.
BLOCK_BYTES_SETTING = "spark.tillmere.blockBytes"
FAN_OUT_SETTING = "spark.tillmere.fanOut"

BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Block:
    """A document batch with auxiliary arrays. Rows hold `doc_id`, `text` and a `doc` struct of all non-text columns."""

    rows: pa.Table
    arrays: Records

    @property
    def texts(self) -> pa.Array:
        return self.rows["text"].combine_chunks()

    @property
    def ranks(self) -> np.ndarray:
        """Document IDs, with nulls replaced by the maximum int64 so they sort last."""
        return self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def to_batch(self, **metadata: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, self.rows.schema, options=options) as writer:
            writer.write_table(self.rows)
        payload = {"rows": sink.getvalue().to_pybytes(), "arrays": pack(self.arrays)}
        return pa.RecordBatch.from_pylist([metadata | payload])

    @classmethod
    def read(cls, serialized: pa.Table | pa.RecordBatch, index: int = 0) -> "Block":
        options = pa.ipc.IpcReadOptions(use_threads=False)
        rows = pa.ipc.open_stream(
            serialized["rows"][index].as_py(), options=options
        ).read_all()
        return cls(rows, unpack(serialized["arrays"][index].as_py()))


@dataclass(frozen=True)
class Blocks:
    """The checkpointed blocks of a corpus. `numbers` is the exclusive upper bound on block IDs.

    `shards * replicas` approximates the number of full blocks, so each replica receives about one block's output.
    """

    stored: DataFrame
    doc_schema: StructType
    numbers: int
    fan_out: int
    shards: int
    replicas: int = 1

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        prepare_fn: Callable[[Block], Block] = lambda block: block,
        block_bytes: int = BLOCK_BYTES,
    ) -> "Blocks":
        """Split each partition into blocks without a shuffle. Documents never span blocks."""
        use_small_batches(docs.sparkSession)
        conf = docs.sparkSession.conf
        block_bytes = int(conf.get(BLOCK_BYTES_SETTING, None) or block_bytes)
        fan_out = int(conf.get(FAN_OUT_SETTING, None) or FAN_OUT)

        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, (rows, size_bytes) in enumerate(
                _coalesce_batches(batches, block_bytes)
            ):
                yield prepare_fn(Block(rows, {})).to_batch(place=index, size=size_bytes)

        input_df = docs.select(
            F.struct("*").dropFields("text").alias("doc"),
            F.col("doc_id").cast("long"),
            "text",
        )
        blocks_df = input_df.mapInArrow(
            build_blocks, "place long, size long, rows binary, arrays binary"
        )
        stored, metrics = checkpoint_with_metrics(
            blocks_df.withColumn("task", F.spark_partition_id()),
            size="coalesce(sum(size), 1)",
            tasks="coalesce(max(task), 0) + 1",
            places="coalesce(max(place), 0) + 1",
        )
        # A coprime golden-ratio multiplier (Fibonacci hashing) spreads block IDs evenly despite partition skew.
        num_ids = metrics["tasks"] * metrics["places"]
        step = next(
            step
            for step in itertools.count(int(0.618 * num_ids))
            if math.gcd(step, num_ids) == 1
        )
        stored = stored.selectExpr(
            f"(place * {metrics['tasks']} + task) * {step} % {num_ids} AS block",
            "rows",
            "arrays",
        )
        doc_schema = StructType().add("doc", input_df.schema["doc"].dataType)
        return cls(
            stored,
            doc_schema,
            num_ids,
            fan_out,
            shards=-(-metrics["size"] // block_bytes),
        )

    def sharded(self, shards: int) -> "Blocks":
        """Return the same blocks configured for lookups against another corpus's shards.

        If that corpus is smaller, each shard is replicated and each replica serves a subset of the blocks.
        """
        return replace(
            self, shards=shards, replicas=max(round(self.shards / shards), 1)
        )

    def each(
        self,
        map_fn: Callable[..., pa.Table],
        schema: str | StructType,
        *responses: DataFrame,
    ) -> DataFrame:
        """Map each block to rows by calling `map_fn` with its ID, the block and its records from each of `responses`."""
        topics = range(len(responses))

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, block_id in enumerate(batch["block"].to_pylist()):
                    yield from map_fn(block_id, Block.read(batch, index)).to_batches()

        def map_cogroup(serialized: pa.Table, packets: pa.Table) -> pa.Table:
            block_responses = (
                decode_packets(packets.filter(packets["topic"].to_numpy() == topic))
                for topic in topics
            )
            return map_fn(
                serialized["block"][0].as_py(), Block.read(serialized), *block_responses
            )

        if not responses:
            return self.stored.mapInArrow(map_batches, schema)
        packets_df = reduce(
            DataFrame.union,
            (responses[topic].withColumn("topic", F.lit(topic)) for topic in topics),
        )
        return (
            self.stored.groupBy("block")
            .cogroup(packets_df.groupBy("address"))
            .applyInArrow(map_cogroup, schema)
        )

    def gather(
        self,
        map_fn: Callable[..., Records],
        reduce_fn: Callable[..., pa.Table],
        schema: str,
        *responses: DataFrame,
    ) -> DataFrame:
        """Run `map_fn` per block and `reduce_fn` per shard. Map output must be sorted by its destination shard, `to`."""
        replicas = self.replicas
        return self._gather(
            map_fn,
            lambda reducer_id, records: reduce_fn(reducer_id // replicas, records),
            schema,
            responses,
        )

    def ask(
        self,
        request_fn: Callable[..., Records],
        response_fn: Callable[[int, Records], Records],
        *responses: DataFrame,
    ) -> DataFrame:
        """Like `gather`, but shards return one response per record. Each block receives responses in request order."""
        route = Route.to(self.numbers, self.fan_out)
        replicas = self.replicas

        def handle_requests(reducer_id: int, requests: Records) -> pa.Table:
            return route.send(
                reducer_id,
                {
                    "to": requests["origin"],
                    **response_fn(reducer_id // replicas, requests),
                },
            )

        return store(
            route.deliver(
                self._gather(request_fn, handle_requests, PACKET_SCHEMA, responses)
            )
        )

    def updated(
        self, update_fn: Callable[..., Block], *responses: DataFrame
    ) -> "Blocks":
        """Apply `update_fn` to each block and its responses, and return the new checkpointed blocks."""

        def update_block(block_id: int, *args) -> pa.Table:
            return pa.Table.from_batches([update_fn(*args).to_batch(block=block_id)])

        return replace(
            self,
            stored=store(
                self.each(
                    update_block, "block long, rows binary, arrays binary", *responses
                )
            ),
        )

    def to_docs(
        self, columns_fn: Callable[..., dict], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Return the documents without `text`, plus the columns `columns_fn` computes from each block and its responses."""
        added_schema = StructType.fromDDL(schema)
        output_schema = StructType([*self.doc_schema, *added_schema])
        arrow_schema = to_arrow_schema(output_schema)

        def add_columns(_: int, block: Block, *block_responses: Records) -> pa.Table:
            return pa.table(
                {"doc": block.rows["doc"], **columns_fn(block, *block_responses)},
                schema=arrow_schema,
            )

        return unwrap_documents(
            self.each(add_columns, output_schema, *responses), *added_schema.names
        )

    def _gather(
        self,
        map_fn: Callable,
        reduce_fn: Callable,
        schema: str,
        responses: tuple[DataFrame, ...],
    ) -> DataFrame:
        replicas = self.replicas
        route = Route.to(self.shards * replicas, self.fan_out)

        def send_records(block_id: int, *args) -> pa.Table:
            records = map_fn(*args)
            replica = assign_buckets(hash_rows(np.array([block_id])), replicas)
            return route.send(
                block_id, records | {"to": records["to"] * replicas + replica}
            )

        packets_df = route.deliver(self.each(send_records, PACKET_SCHEMA, *responses))
        reducers_df = self.stored.sparkSession.range(
            self.shards * replicas, numPartitions=1
        )
        return (
            reducers_df.groupBy("id")
            .cogroup(packets_df.groupBy("address"))
            .applyInArrow(
                lambda reducer, packets: reduce_fn(
                    reducer["id"][0].as_py(), decode_packets(packets)
                ),
                schema,
            )
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.Table, int]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], block_bytes // 16):
            buffer.append(batch[row_slice])
            buffered_bytes += int(estimate_row_bytes(buffer[-1]["text"]).sum())
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffer).combine_chunks(), buffered_bytes
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks(), buffered_bytes
