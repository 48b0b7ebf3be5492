"""Deterministic ids derived from row values, so separate jobs get the same ids without a join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, when, xxhash64

PACKED_BITS = 63
HASHED_ID_SIGN_BIT = -(2**PACKED_BITS)


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-safe 64-bit hash of the columns, treating -0.0 as 0.0.

    ``xxhash64`` skips nulls, so (null, 5) and (5, null) would collide. To prevent this, each value
    is preceded by a null flag. Different seeds give independent hashes.
    """
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in columns)
    return expr(f"xxhash64({seed}, {hash_inputs})")


@dataclass(frozen=True)
class BitField:
    """A fixed-point number encoded in ``bits`` bits as an offset from the field's minimum value."""

    value: str
    bits: int
    steps_per_unit: int = 1
    signed: bool = False

    @property
    def content(self) -> str:
        """SQL for the encoded value."""
        return f"({self._steps} + {self._zero})" if self.signed else self._steps

    @property
    def fits(self) -> str:
        """SQL predicate for whether the value can be encoded losslessly."""
        return f"{self._steps} / {self.steps_per_unit} = {self.value}"

    def restored(self, encoded: str) -> str:
        """Return SQL that decodes the value from the low bits of ``encoded``."""
        scaled = f"(({encoded} & {2**self.bits - 1}L) - {self._zero}L)"
        return (
            scaled
            if self.steps_per_unit == 1
            else f"({scaled} / {self.steps_per_unit})"
        )

    @property
    def _zero(self) -> int:
        return 2 ** (self.bits - 1) if self.signed else 0

    @property
    def _steps(self) -> str:
        rounded = f"rint({self.value} * {self.steps_per_unit}D)"
        return f"bigint(least(greatest({rounded}, {-self._zero}), {2**self.bits - 1 - self._zero}))"


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def surrogate_key(
    columns: Sequence[str], fields: Sequence[BitField], hash_nulls: bool
) -> Column:
    """Return a bigint surrogate key for the natural key ``columns``.

    A 64-bit hash starts to collide at a few billion members, so keys that fit ``fields`` are
    bit-packed into non-negative ids that are collision-free and preserve sort order. The rest are
    hashed to negative ids. Keys containing nulls get an id only if ``hash_nulls`` is set.
    """
    if sum(field.bits for field in fields) > PACKED_BITS:
        raise ValueError(f"the fields of a key must fit into {PACKED_BITS} bits")
    packed = fields[0].content
    for field in fields[1:]:
        packed = f"shiftleft({packed}, {field.bits}) | {field.content}"
    key = when(expr(" AND ".join(field.fits for field in fields)), expr(packed))
    key = key.when(
        all_not_null(columns), xxhash64(*columns).bitwiseOR(HASHED_ID_SIGN_BIT)
    )
    return (
        key.otherwise(fingerprint(columns).bitwiseOR(HASHED_ID_SIGN_BIT))
        if hash_nulls
        else key
    )


def unpack_fields_sql(packed: str, fields: Sequence[BitField]) -> list[str]:
    """Return SQL that decodes each field from a packed (non-negative) id."""
    shifts = [sum(field.bits for field in fields[i + 1 :]) for i in range(len(fields))]
    return [
        field.restored(f"shiftright({packed}, {shift})")
        for field, shift in zip(fields, shifts)
    ]
