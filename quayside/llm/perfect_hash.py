"""A count lookup table indexed by a sharded minimal perfect hash function.

Each key consists of two independent hashes, which determine a shard and a slot in that shard's arrays. The
``fingerprint`` stored in the slot verifies that it belongs to the key. As in PTHash (Pibiri and Trani,
2021), a shard's keys are grouped into small buckets, and each bucket has a *pilot* value chosen to
map its keys to free slots. Every slot is occupied, and each key uses about 13 bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import sizes_to_offsets
from quayside.operators.joins import salted_join
from quayside.workspace import materialize, stage

KEYS_PER_SHARD = 2048
_KEYS_PER_BUCKET = 3
_BYTES_PER_KEY = 8 + 4 + 4 / _KEYS_PER_BUCKET
_MAX_COUNT = 2**31 - 1
# Small enough to avoid overflow, so Spark and NumPy compute identical slots.
_MODULUS = 2**31 - 1
_PILOT_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class CountArrays:
    """Concatenated shard arrays and their start offsets, for in-memory lookups within a task."""

    pilots: np.ndarray
    first_pilot: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    first_slot: np.ndarray

    def lookup(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing."""
        result = np.zeros(len(hashes), np.int32)
        shard = hashes % (len(self.first_slot) - 1)
        num_slots = self.first_slot[shard + 1] - self.first_slot[shard]
        probe_indices = np.flatnonzero(num_slots)
        shard = shard[probe_indices]
        hashes = hashes[probe_indices]
        fingerprints = fingerprints[probe_indices]
        num_buckets = self.first_pilot[shard + 1] - self.first_pilot[shard]
        pilots = self.pilots[
            self.first_pilot[shard] + fingerprints % num_buckets
        ].astype(np.int64)
        slot = self.first_slot[shard] + _compute_slot(
            hashes, fingerprints, pilots, num_slots[probe_indices]
        )
        result[probe_indices] = np.where(
            self.fingerprints[slot] == fingerprints, self.counts[slot], 0
        )
        return result


@dataclass(frozen=True)
class CountTable:
    """A distributed count lookup table.

    ``shards`` has one row per non-empty shard, with ``shard``, ``pilots``, ``fingerprints`` and ``counts`` columns.
    """

    shards: DataFrame
    shard_count: int
    key_count: int

    @classmethod
    def build(cls, counts: DataFrame) -> CountTable:
        """Build a table from distinct keys (``hash``, ``fingerprint``) and their ``count``, capped at 2**31 - 1."""
        keys = stage(
            counts.selectExpr(
                "hash", "fingerprint", f"int(least(count, {_MAX_COUNT})) AS count"
            )
        )
        shard_count = max(1, math.ceil(keys.count / KEYS_PER_SHARD))
        sharded = keys.rows.withColumn(
            "shard", F.pmod("hash", F.lit(shard_count))
        ).groupBy("shard")
        schema = (
            "shard long, pilots array<int>, fingerprints array<long>, counts array<int>"
        )
        shards = materialize(sharded.applyInArrow(_build_shard, schema))
        keys.discard()
        return cls(shards, shard_count, keys.count)

    @property
    def size_in_bytes(self) -> int:
        return math.ceil(self.key_count * _BYTES_PER_KEY)

    def fetch(self) -> CountArrays:
        """Collect the entire table into driver memory. Check ``size_in_bytes`` first."""
        shards = self.shards.toArrow().sort_by("shard")

        def flatten_column(name: str) -> tuple[np.ndarray, np.ndarray]:
            lists = shards[name].combine_chunks()
            sizes = np.zeros(self.shard_count, np.int64)
            sizes[shards["shard"].to_numpy()] = lists.value_lengths().to_numpy()
            return lists.flatten().to_numpy(), sizes_to_offsets(sizes)

        return CountArrays(
            *flatten_column("pilots"),
            flatten_column("fingerprints")[0],
            *flatten_column("counts"),
        )

    def route(self, probes: DataFrame) -> DataFrame:
        """Return the matching ``probes`` with their ``count``. Joins by shard, so it scales to any table size."""
        sharded_probes = probes.withColumn(
            "shard", F.pmod("hash", F.lit(self.shard_count))
        )
        pilot = "bigint(pilots[int(pmod(fingerprint, size(pilots)))])"
        slot = f"int(pmod(hash ^ fingerprint ^ ({pilot} * {_PILOT_MULTIPLIER}), {_MODULUS} - {pilot}) % size(counts))"
        matched = salted_join(sharded_probes, self.shards, ["shard"]).where(
            f"fingerprints[{slot}] = fingerprint"
        )
        return matched.selectExpr(*probes.columns, f"counts[{slot}] AS count")


def _compute_slot(
    hashes: np.ndarray,
    fingerprints: np.ndarray,
    pilots: np.ndarray,
    num_slots: np.ndarray | int,
) -> np.ndarray:
    return (
        (hashes ^ fingerprints ^ pilots * _PILOT_MULTIPLIER)
        % (_MODULUS - pilots)
        % num_slots
    )


def _build_shard(keys: pa.Table) -> pa.Table:
    """Build one shard by finding the smallest collision-free pilot for each bucket.

    The largest buckets are placed first, while most slots are still free.
    """
    hashes, fingerprints, counts = (
        keys[name].to_numpy() for name in ("hash", "fingerprint", "count")
    )
    pilots = np.zeros(math.ceil(len(keys) / _KEYS_PER_BUCKET), np.int32)
    bucket_ids = fingerprints % len(pilots)
    sizes = np.bincount(bucket_ids, minlength=len(pilots))
    rows_by_bucket = np.split(np.argsort(bucket_ids), sizes_to_offsets(sizes)[1:-1])
    slot_to_row = np.full(len(keys), -1)
    for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]:
        rows = rows_by_bucket[bucket]
        for start in count(step=256):
            slots = _compute_slot(
                hashes[rows],
                fingerprints[rows],
                np.arange(start, start + 256)[:, None],
                len(keys),
            )
            is_valid = (slot_to_row[slots] < 0).all(axis=1) & np.diff(
                np.sort(slots)
            ).all(axis=1)
            if is_valid.any():
                pilots[bucket], slot_to_row[slots[is_valid.argmax()]] = (
                    start + is_valid.argmax(),
                    rows,
                )
                break
    arrays = {
        "pilots": [pilots],
        "fingerprints": [fingerprints[slot_to_row]],
        "counts": [counts[slot_to_row]],
    }
    return pa.table({"shard": keys["shard"][:1]} | arrays)
