"""Batched, multi-stage shuffle for large numbers of small records.

A Spark row costs tens of bytes and about a microsecond, which is too much overhead for one record per word
of a corpus. Instead, each row holds a packet: a compressed columnar batch of all records from one source
to one destination. With many destinations, packets would degrade to single records, so they are routed
through multiple shuffle stages, each splitting its input at most `FAN_OUT` ways.
"""

import itertools
import pickle
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmere.llm.kit.arrays import (
    find_run_boundaries,
    lengths_to_offsets,
    radix_argsort,
)

# Equal-length columns, each holding either 64-bit integers or byte strings (as an object array).
Records = dict[str, np.ndarray]

FAN_OUT = 256
PACKET_SCHEMA = "address long, sender long, packet binary"


def pack(columns: Records) -> bytes:
    """Compress and serialize named arrays, which may differ in length."""
    codec = pa.Codec("zstd", 1)
    return pickle.dumps(
        {name: _pack_column(values, codec) for name, values in columns.items()}
    )


def unpack(packed: bytes) -> Records:
    codec = pa.Codec("zstd")
    return {
        name: _unpack_column(*encoded, codec)
        for name, encoded in pickle.loads(packed).items()
    }


def _pack_column(values: np.ndarray, codec: pa.Codec) -> tuple:
    """Compress each byte plane separately, first applying delta and zigzag encoding to mostly increasing integers."""
    string_data = None
    if values.dtype == object:
        string_data = codec.compress(b"".join(values), asbytes=True)
        values = np.fromiter(map(len, values), np.int64, len(values))
    values = values.astype(np.int64, copy=False)
    min_value = int(values.min()) if len(values) else 0
    if not len(values) or values.max() == min_value:
        return len(values), min_value, False, [], string_data
    values = values - min_value
    use_delta = 4 * np.count_nonzero(values[1:] < values[:-1]) < np.count_nonzero(
        values[1:] > values[:-1]
    )
    if use_delta:
        values[1:] -= values[:-1].copy()
        values = values << 1 ^ values >> 63
    byte_width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
    planes = [
        codec.compress(values.view(np.uint8)[i::8].copy(), asbytes=True)
        for i in range(byte_width)
    ]
    return len(values), min_value, bool(use_delta), planes, string_data


def _unpack_column(
    count: int,
    min_value: int,
    use_delta: bool,
    planes: list,
    string_data: bytes | None,
    codec: pa.Codec,
):
    values = np.zeros(count, np.int64)
    for i, plane in enumerate(planes):
        values.view(np.uint8)[i::8] = np.frombuffer(
            codec.decompress(plane, count), np.uint8
        )
    if use_delta:
        values = np.cumsum((values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1))
    values += min_value
    if string_data is None:
        return values
    offsets = lengths_to_offsets(values)
    buffers = [None, pa.py_buffer(offsets), codec.decompress(string_data, offsets[-1])]
    return pa.Array.from_buffers(pa.large_binary(), count, buffers).to_numpy(
        zero_copy_only=False
    )


def decode_packets(packets: pa.Table) -> Records:
    """Decode packets into records ordered by `origin`, then by send order. With no packets, every column is empty."""
    batches = [
        unpack(packet) for packet in packets.sort_by("sender")["packet"].to_pylist()
    ]
    records = defaultdict(lambda: np.empty(0, np.int64))
    for name in list(batches[0]) if batches else ():
        records[name] = np.concatenate([batch.pop(name) for batch in batches])
    return records


@dataclass(frozen=True)
class Route:
    """Routing plan for a multi-stage shuffle. Each address in the next stage covers `stride` destinations."""

    stride: int
    fan_out: int

    @classmethod
    def to(cls, num_destinations: int, max_fan_out: int = FAN_OUT) -> "Route":
        """Plan a route with equal fan-out per stage, so a relay for `fan_out` senders gets about one sender's volume."""
        num_stages = next(
            n for n in itertools.count(1) if max_fan_out**n >= num_destinations
        )
        fan_out = next(
            n for n in itertools.count(1) if n**num_stages >= num_destinations
        )
        return cls(fan_out ** (num_stages - 1), fan_out)

    def send(self, origin: int, records: Records) -> pa.Table:
        """Tag records with `origin` and encode them as packets. Records must be sorted by `to`."""
        return self._packets(
            origin, {**records, "origin": np.broadcast_to(origin, len(records["to"]))}
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle packets through relay stages until each `address` is the final destination of all its records."""
        if self.stride == 1:
            return packets
        next_route = Route(self.stride // self.fan_out, self.fan_out)

        def forward_packets(group: pa.Table) -> pa.Table:
            records = decode_packets(group)
            order = radix_argsort(records["to"])
            return next_route._packets(
                group["relay"][0].as_py(),
                {name: records[name][order] for name in records},
            )

        relay_groups = packets.selectExpr(
            "*", f"sender DIV {self.fan_out} AS relay"
        ).groupBy("address", "relay")
        return next_route.deliver(
            relay_groups.applyInArrow(forward_packets, PACKET_SCHEMA)
        )

    def _packets(self, sender: int, records: Records) -> pa.Table:
        addresses = records["to"] // self.stride
        bounds = find_run_boundaries(addresses).tolist()
        packets = [
            pack({name: values[start:end] for name, values in records.items()})
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.table(
            {
                "address": pa.array(addresses[bounds[:-1]], pa.int64()),
                "sender": pa.array([sender] * len(packets), pa.int64()),
                "packet": pa.array(packets, pa.binary()),
            }
        )
