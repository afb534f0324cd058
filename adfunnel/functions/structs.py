"""Helpers for struct columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, sha2, to_json, unhex
from pyspark.sql.types import DoubleType, StructField


def expand_struct_once(struct: Column) -> Column:
    """Select the fields of an expensive struct expression, such as parsed JSON, evaluating it once per row.

    With `struct.*`, every downstream filter on a field is pushed down with its own copy of the parse expression.
    """
    return inline(array(struct))


def digest(fields: list[StructField]) -> Column:
    """Compute a SHA-256 hash of the given columns, for comparing wide rows without shuffling them.

    Null equals null, NaN equals NaN and -0.0 equals 0.0; an empty string differs from null.
    """
    values = [
        (
            (col(field.name) + 0.0).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in fields
    ]
    return unhex(sha2(to_json(F.struct(*values)), 256))
