"""Route each block's entries to hash shards and return a boolean response for each entry.

Requests are batched as flat arrays, one row per sender and receiver, and responses are bitmaps in
the same order. Block and shard counts both grow with the corpus, so a direct shuffle would degrade
to one row per entry. Above `fan_out` shards, routing therefore takes two hops. Shards and blocks
are grouped into bundles of about sqrt(shards) members, and a relay connects one bundle of each.
This caps the rows that any block, relay or shard sends or receives at the bundle size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

FAN_OUT = 1024

_ADDRESS_SCHEMA = "shard int, block int, size int"
_RESPONSE_SCHEMA = f"{_ADDRESS_SCHEMA}, flags binary"
_LANE_DTYPE = np.uint16


@dataclass(frozen=True)
class Routes:
    """Routing plan. `fields` maps entry fields to NumPy dtypes, and `lanes` is the bundle size."""

    fields: dict[str, object]
    lanes: int

    @classmethod
    def among(
        cls, shards: int, fields: dict[str, object], fan_out: int = FAN_OUT
    ) -> "Routes":
        return cls(fields, 1 if shards <= fan_out else math.isqrt(shards - 1) + 1)

    @property
    def schema(self) -> str:
        """The schema of the request rows returned by `send`."""
        return self._schema(*(["lane"] if self.lanes > 1 else []))

    def send(self, block: int, shard: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """Build request rows from a block's entries, which must be sorted by ascending `shard`."""
        if self.lanes > 1:
            fields["lane"] = (shard % self.lanes).astype(_LANE_DTYPE)
        return _rows(block, shard // self.lanes, fields)

    def ask(
        self, requests: DataFrame, predicate: Callable[..., np.ndarray]
    ) -> DataFrame:
        """Return responses keyed by `block`. Use `decode_responses` to read one block's results.

        `predicate` receives the fields of all entries in one shard and returns a boolean for each.
        """

        def evaluate_shard(rows: pa.Table) -> pa.Table:
            return _build_responses(rows, predicate(**self._entries(rows)))

        def forward_requests(rows: pa.Table) -> pa.Table:
            rows, lane, order = _order_by_lane(rows)
            shard = rows["shard"][0].as_py() * self.lanes + lane[order].astype(np.int64)
            fields = {
                name: values[order] for name, values in self._entries(rows).items()
            }
            return _rows(rows["relay"][0].as_py(), shard, fields)

        def forward_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            rows, _, order = _order_by_lane(rows)
            flags = np.empty(len(order), bool)
            flags[order] = decode_responses(responses)
            return _build_responses(rows, flags)

        if self.lanes == 1:
            return requests.groupBy("shard").applyInArrow(
                evaluate_shard, _RESPONSE_SCHEMA
            )
        relayed = requests.withColumn("relay", (col("block") / self.lanes).cast("int"))
        relays = relayed.repartition("shard", "relay").groupBy("shard", "relay")
        forwarded = relays.applyInArrow(forward_requests, self._schema())
        responses = forwarded.groupBy("shard").applyInArrow(
            evaluate_shard, _RESPONSE_SCHEMA
        )
        responses = responses.withColumn(
            "bundle", (col("shard") / self.lanes).cast("int")
        )
        return relays.cogroup(responses.groupBy("bundle", "block")).applyInArrow(
            forward_responses, _RESPONSE_SCHEMA
        )

    def _schema(self, *extra_fields: str) -> str:
        return ", ".join(
            [
                _ADDRESS_SCHEMA,
                *(f"{name} binary" for name in [*self.fields, *extra_fields]),
            ]
        )

    def _entries(self, rows: pa.Table) -> dict[str, np.ndarray]:
        return {
            name: _decode_byte_planes(rows[name], dtype)
            for name, dtype in self.fields.items()
        }


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode a block's responses into booleans, in the order its entries were sent."""
    rows = responses.sort_by("shard")
    bitmaps = zip(rows["flags"].to_pylist(), rows["size"].to_pylist())
    bits = [
        np.unpackbits(np.frombuffer(flags, np.uint8), count=size)
        for flags, size in bitmaps
    ]
    return np.concatenate([np.empty(0, np.uint8), *bits]).view(bool)


def _rows(
    sender: int, receiver_ids: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.Table:
    receivers, starts, sizes = np.unique(
        receiver_ids, return_index=True, return_counts=True
    )
    columns = {
        "shard": receivers.astype(np.int32),
        "block": np.full(len(receivers), sender, np.int32),
        "size": sizes.astype(np.int32),
    }
    for name, values in fields.items():
        chunks = (values[start : start + size] for start, size in zip(starts, sizes))
        columns[name] = pa.array(map(_encode_byte_planes, chunks), pa.binary())
    return pa.table(columns)


def _build_responses(requests: pa.Table, flags: np.ndarray) -> pa.Table:
    chunks = np.split(flags, np.cumsum(requests["size"].to_numpy())[:-1])
    packed = pa.array([np.packbits(chunk).tobytes() for chunk in chunks])
    return requests.select(["shard", "block", "size"]).append_column("flags", packed)


def _order_by_lane(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a relay's sorted rows, entry lanes, and a stable lane order for both directions."""
    rows = rows.sort_by("block")
    lane = _decode_byte_planes(rows["lane"], _LANE_DTYPE)
    return rows, lane, np.argsort(lane, kind="stable")


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Group numbers' bytes by position (byte stream split) to improve shuffle compression."""
    if values.dtype.kind == "V":
        return values.tobytes()
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _decode_byte_planes(packed: pa.ChunkedArray, dtype) -> np.ndarray:
    chunks, dtype = packed.to_pylist(), np.dtype(dtype)
    if dtype.kind == "V":
        return np.frombuffer(b"".join(chunks), dtype)
    planes = [
        np.frombuffer(chunk, np.uint8).reshape(dtype.itemsize, -1) for chunk in chunks
    ]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(dtype).ravel()
