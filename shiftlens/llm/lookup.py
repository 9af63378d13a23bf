"""Pick the rows whose keys may be wanted, without a shuffle of the table they are in."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.session import materialize

SLOTS = 1 << 23


def slot(key: Column) -> Column:
    return F.pmod(key, F.lit(SLOTS))


def used_slots(keys: DataFrame, key: str) -> np.ndarray:
    """One flag for each slot that a 64-bit key of ``keys`` falls in: always 1 MB, however many keys.

    The more keys, the more rows pass by chance. A join has to follow, which then gets few rows.
    """
    at = slot(F.col(key)) + 1
    maps = keys.filter(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(at).alias("part"))
    flags = np.zeros(SLOTS, bool)
    for row in maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        flags[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    return np.packbits(flags)


def is_used(slots: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the slots numbered ``at`` are in use."""
    return (slots[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


@dataclass
class Held:
    """Which slots are in use, as a small table: 131,072 rows of 64 flags at most, however many keys there are."""

    flags: DataFrame

    @classmethod
    def by(cls, keys: DataFrame, key: Column) -> Held:
        """The slots of the 64-bit ``key`` of ``keys``."""
        at = slot(key)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
        flags = keys.filter(key.isNotNull()).groupBy(F.floor(at / 64).alias("held_at")).agg(F.bit_or(bit).alias("held_bits"))
        return cls(materialize(flags, "held-slots"))

    def mark(self, table: DataFrame, key: Column, mark: str) -> DataFrame:
        """``table`` with the column ``mark``: true if the row's key may be among the keys, and for few other rows."""
        at, name = slot(key), fresh_name(table, "slot")
        word, bits = fresh_name(table, "held_at"), fresh_name(table, "held_bits")
        flags = F.broadcast(self.flags.select(F.col("held_at").alias(word), F.col("held_bits").alias(bits)))
        placed = table.withColumn(name, F.coalesce(at, F.lit(0)))
        found = placed.join(flags, F.floor(F.col(name) / 64) == F.col(word), "left")
        held = F.getbit(F.coalesce(bits, F.lit(0)), (F.col(name) % 64).cast("int")) == 1
        return found.withColumn(mark, held).drop(name, word, bits)

    def split(self, table: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows of ``table`` whose key may be among the keys, few others with them, and the rest."""
        mark = fresh_name(table, "held")
        marked = self.mark(table, key, mark)
        return marked.filter(F.col(mark)).select(*table.columns), marked.filter(~F.col(mark)).select(*table.columns)


def fresh_name(table: DataFrame, name: str) -> str:
    """A column name that ``table`` does not have, ``name`` with underscores in front."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def left_join(
    table: DataFrame, key: str, few: DataFrame, change: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Left join on ``key`` that only moves the rows of ``table`` that may have a partner.

    ``few`` has one row at most for each key. It is read twice and should be a written table. ``change``
    works on the moved rows alone, after the join.
    """
    hashed, partner = F.xxhash64(key), fresh_name(table, "partner")
    near, far = Held.by(few, hashed).split(table, hashed)
    partners = few.withColumnRenamed(key, partner)
    near = near.join(partners, F.col(key).eqNullSafe(F.col(partner)), "left").drop(partner)
    near = change(near) if change else near
    return near.unionByName(far, allowMissingColumns=True)


def without(table: DataFrame, key: str, unwanted: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``key`` is not among the distinct ones of ``unwanted``, a written table.

    A null key is never unwanted.
    """
    mark = fresh_name(table, "unwanted")
    found = left_join(table, key, unwanted.filter(F.col(key).isNotNull()).select(key, F.lit(True).alias(mark)))
    return found.filter(F.col(mark).isNull()).select(*table.columns)
