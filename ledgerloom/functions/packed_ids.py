"""Time-ordered, Snowflake-style 64-bit ids generated by the accounting application."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftright

from ledgerloom.functions.columns import ColumnLike, as_column

# Bit layout: (offset, width) of each field. The remaining high bits hold milliseconds since
# the custom epoch, EPOCH_MS.
FIELDS = {"data_centre": (23, 2), "worker": (7, 16), "sequence_no": (0, 7)}
TIME_SHIFT = 25
EPOCH_MS = 1480166465631


def unpack_id(packed: ColumnLike) -> dict[str, Column]:
    """Decode an id into ``created_ms``, ``data_centre``, ``worker`` and ``sequence_no``."""
    packed = as_column(packed)
    fields = {"created_ms": shiftright(packed, TIME_SHIFT) + EPOCH_MS}
    for name, (shift, width) in FIELDS.items():
        fields[name] = (
            shiftright(packed, shift).bitwiseAND((1 << width) - 1).cast("int")
        )
    return fields


def pack_id(created_ms: ColumnLike, **fields: ColumnLike) -> Column:
    """Encode the fields as a 64-bit id. Inverse of :func:`unpack_id`."""
    packed = shiftleft(as_column(created_ms) - EPOCH_MS, TIME_SHIFT)
    for name, (shift, _) in FIELDS.items():
        packed = packed.bitwiseOR(
            shiftleft(as_column(fields[name]).cast("bigint"), shift)
        )
    return packed
