"""Versioned mapping of virtual slots to shards, with rebalancing and persistence."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from cropledger.sources.filesystem import FileSystem

N_SLOTS = 8192
TOLERANCE = 0.005


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard assignment. The slot count is fixed, so records never change slots."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def dealt(cls, n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
        """Create version 0, assigning slots to shards round-robin."""
        if not 0 < n_shards <= n_slots:
            raise ValueError(f"there must be 1 to {n_slots} shards")
        return cls(0, n_shards, tuple(slot % n_shards for slot in range(n_slots)))

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Return the next version, balanced over ``n_shards`` shards, or ``self`` if unchanged.

        Slots of removed shards are reassigned to the least-loaded shards. Slots then move greedily
        from heavily loaded shards to the least-loaded one until loads differ by at most
        ``tolerance`` times the mean, or no move improves the balance.
        """
        if not 0 < n_shards <= len(self.shards):
            raise ValueError(f"there must be 1 to {len(self.shards)} shards")
        shards, loads = list(self.shards), [0] * n_shards
        shard_slots: list[set[int]] = [set() for _ in range(n_shards)]

        def find_least_loaded_shard() -> int:
            return min(
                range(n_shards),
                key=lambda shard: (loads[shard], len(shard_slots[shard])),
            )

        def assign_slot(slot: int, shard: int) -> None:
            shards[slot] = shard
            shard_slots[shard].add(slot)
            loads[shard] += slot_bytes[slot]

        def find_slot_to_move(target: int) -> int | None:
            for source in sorted(range(n_shards), key=lambda shard: -loads[shard]):
                imbalance = loads[source] - loads[target]
                if imbalance <= tolerance * sum(loads) / n_shards:
                    break
                if candidates := [
                    slot
                    for slot in shard_slots[source]
                    if 0 < slot_bytes[slot] < imbalance
                ]:
                    return min(
                        candidates,
                        key=lambda slot: (abs(imbalance - 2 * slot_bytes[slot]), slot),
                    )
            return None

        slots_by_size_desc = sorted(
            range(len(shards)), key=lambda slot: -slot_bytes[slot]
        )
        for slot in sorted(
            slots_by_size_desc, key=lambda slot: shards[slot] >= n_shards
        ):
            assign_slot(
                slot,
                shards[slot] if shards[slot] < n_shards else find_least_loaded_shard(),
            )
        while (
            slot := find_slot_to_move(target := find_least_loaded_shard())
        ) is not None:
            shard_slots[shards[slot]].remove(slot)
            loads[shards[slot]] -= slot_bytes[slot]
            assign_slot(slot, target)
        is_unchanged = (n_shards, tuple(shards)) == (self.n_shards, self.shards)
        return (
            self if is_unchanged else SlotMap(self.version + 1, n_shards, tuple(shards))
        )


class SlotMapHistory:
    """An append-only store of slot map versions, with one small JSON file per version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark, folder)
        self._folder = folder

    def versions(self) -> list[int]:
        """Return the stored version numbers in ascending order."""
        filenames = self._files.names(self._folder)
        return sorted(
            int(m[1])
            for name in filenames
            if (m := re.fullmatch(r"v(\d+)\.json", name))
        )

    def load(self, version: int) -> SlotMap:
        """Load the given version of the map."""
        fields = json.loads(self._files.read_text(f"{self._folder}/v{version}.json"))
        return SlotMap(version, fields["n_shards"], tuple(fields["shards"]))

    def save(self, slot_map: SlotMap) -> None:
        """Publish a new version. Raises if another writer has already created that version."""
        path = f"{self._folder}/v{slot_map.version}.json"
        self._files.create_text(path, json.dumps(asdict(slot_map)))
