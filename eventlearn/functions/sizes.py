"""In-memory size estimates for DataFrames. File sizes are unreliable because repeated values compress so well."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

NARROW_ROW_BYTES = 128

# Every value occupies a fixed-size slot in its row; variable-length values also need space for their content.
_SLOT_BYTES = 8


def narrow_rows(df: DataFrame) -> Column:
    """Return an aggregate for the size of ``df`` in units of ``NARROW_ROW_BYTES``, rounding each row up."""
    row_bytes = _content_bytes(F.struct("*"), df.schema)
    return F.zeroifnull(F.sum(F.ceil(row_bytes / NARROW_ROW_BYTES)))


def estimate_broadcast_size(df: DataFrame) -> int:
    """Compute ``narrow_rows`` for a DataFrame, for comparison with the broadcast threshold."""
    return df.agg(narrow_rows(df)).first()[0]


def _value_bytes(value: Column, data_type: DataType) -> Column:
    return _SLOT_BYTES + F.zeroifnull(_content_bytes(value, data_type))


def _content_bytes(value: Column, data_type: DataType) -> Column:
    zero = F.lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return F.octet_length(value)
        case StructType():
            return sum(
                (
                    _value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                zero,
            )
        case ArrayType():
            return F.aggregate(
                value,
                zero,
                lambda acc, item: acc + _value_bytes(item, data_type.elementType),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _content_bytes(F.map_entries(value), ArrayType(entry_type))
    return zero
