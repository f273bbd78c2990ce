"""Column expressions over the nested objects of an archived event."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def present(df: DataFrame, name: str) -> Column:
    """True when the object `name` is there and has at least one non-null field.

    `{}` parses to a non-null struct whose fields are all NULL, so testing the
    struct alone would count it as present.
    """
    fields = df.schema[name].dataType.fieldNames()
    return reduce(lambda a, b: a | b, [F.col(f"{name}.{f}").isNotNull() for f in fields])


def blank_to_null(column: Column) -> Column:
    """Empty text becomes NULL; any other text is kept exactly."""
    return F.when(column != F.lit(""), column)


def object_fields(df: DataFrame, name: str) -> list[Column]:
    """The fields of object `name`, each with `blank_to_null` applied to text."""
    out = []
    for f in df.schema[name].dataType.fields:
        c = F.col(f"{name}.{f.name}")
        out.append((blank_to_null(c) if isinstance(f.dataType, T.StringType) else c).alias(f.name))
    return out
