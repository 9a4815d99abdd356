"""Helpers for struct columns."""

from pyspark.sql import Column
from pyspark.sql.functions import struct


def make_struct(**fields: Column) -> Column:
    """Build a struct from named fields. Structs compare field by field, in argument order."""
    return struct(*(value.alias(name) for name, value in fields.items()))
