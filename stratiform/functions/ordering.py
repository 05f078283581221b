"""Seeded, partition-independent row order used by the exact splits.

Every row gets a *position*, a string whose first 32 characters are hex
digits of a seeded hash. Sorting by position is a seeded shuffle that depends
only on the row, never on input order or partitioning.

- With a key: ``md5("<seed>:<key>")`` followed by the key itself.
- Without one: a seeded 128-bit hash of the row's content (two 64-bit xxhash
  chains), so exact copies of a row share one position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_LEN = 32


def _hash_parts(columns: Sequence[str | T.StructField]) -> list[Column]:
    # Every value is followed by its null flag so that nulls in different
    # columns never cancel out. Maps are hashed as their sorted entries.
    parts = []
    for column in columns:
        name = column if isinstance(column, str) else column.name
        c = F.col(f"`{name}`")
        is_map = not isinstance(column, str) and isinstance(column.dataType, T.MapType)
        parts.extend([F.array_sort(F.map_entries(c)) if is_map else c, c.isNull()])
    return parts


def _hex64(h: Column) -> Column:
    return F.lpad(F.hex(h), 16, "0")


def row_digest(columns: Sequence[str | T.StructField], salt: str = "row-digest") -> Column:
    """128-bit content digest of a row as 32 hex characters.

    Two 64-bit xxhash chains with different leading salts. Columns are names
    or schema fields; a map column needs its field.
    """
    parts = _hash_parts(columns)
    first = F.xxhash64(F.lit(f"{salt}-a"), *parts)
    second = F.xxhash64(F.lit(f"{salt}-b"), *parts)
    return F.concat(_hex64(first), _hex64(second))


def identity_column(columns: Sequence[str | T.StructField], key: str | None) -> Column:
    """What tells rows apart: the key as text, or a digest of the whole row."""
    if key is not None:
        return F.col(f"`{key}`").cast("string")
    return row_digest(columns)


def position_column(columns: Sequence[str | T.StructField], seed: int, key: str | None = None) -> Column:
    """Seeded sort position (see the module docstring)."""
    if key is not None:
        identity = identity_column(columns, key)
        return F.concat(F.md5(F.concat(F.lit(f"{int(seed)}:"), identity)), identity)
    return row_digest(columns, salt=f"position-{int(seed)}")


def uniform_draw(identity: Column, seed: int) -> Column:
    """A seeded number in [0, 1) from what tells a row apart.

    Uses 52 bits of a seeded hash, which a double holds exactly.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"draw-{int(seed)}"), identity), 12)
    return bits.cast("double") / F.lit(float(2**52))
