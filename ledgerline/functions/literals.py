"""Small literal tables built inside the JVM.

Parameter lists (a viewer panel, the known role names, a one-row state
record) become DataFrames through `inline` over an array of structs, so no
Python worker is started to ship them and the optimizer sees them as
constants of known, bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A DataFrame with the given rows and schema, computed without Python workers."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = struct.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
