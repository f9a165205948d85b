"""Reading corpus tables, writing intermediate ones, and thinning by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.snapshot import table_snapshot
from ledgerline.sources.tables import table_path

# Cells of a membership table: rows of 64 bits, about 16 MB in all. Where the number
# of keys is known, there is a cell for every four of them, up to the second bound.
CELLS, MOST_CELLS = 1 << 18, 1 << 21


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one corpus table with the schema that its files carry."""
    return spark.read.parquet(table_path(base_dir, name))


def written(df: DataFrame, kind: str) -> DataFrame:
    """`df` as a table in the shared folder: computed once, and safe when executors are lost."""
    folder, back = table_snapshot(df, kind)
    _made[id(back)] = (back, folder)
    return back


# Tables that this process has written and may remove, by the DataFrame that reads them.
_made: dict[int, tuple[DataFrame, str]] = {}


def discard(table: DataFrame) -> None:
    """Remove a table that `written` made and that no result still to be computed reads; others stay."""
    _, folder = _made.pop(id(table), (None, None))
    if folder:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def mark_likely(df: DataFrame, key: str, keys: DataFrame, mark: str, count: int | None = None) -> DataFrame:
    """Add whether a row's `key` is probably in the one column of `keys`.

    True for every member, and for some others too, so an exact join has to
    follow; it spares that join's shuffle most rows. The keys are held as bits
    in a table of bounded size, so it can be broadcast however many keys there
    are; `count` fits it to their number. A null key is never marked.
    """
    bits = 64 * (CELLS if count is None else min(MOST_CELLS, max(CELLS, count // 4)))
    cells = (
        keys.select(F.pmod(F.xxhash64(F.col(keys.columns[0]).cast("long")), F.lit(bits)).alias("_spot"))
        .groupBy(F.shiftright("_spot", 6).cast("int").alias("_cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_spot % 64 as int))")).alias("_bits"))
    )
    own = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bits)))
    return (
        df.withColumn("_own", own)
        .withColumn("_cell", F.shiftright("_own", 6).cast("int"))
        .join(F.broadcast(cells), "_cell", "left")
        .withColumn(mark, F.coalesce(F.expr("shiftright(_bits, cast(_own % 64 as int)) & 1L") == 1, F.lit(False)))
        .drop("_own", "_cell", "_bits")
    )


def likely_in(df: DataFrame, key: str, keys: DataFrame, count: int | None = None) -> DataFrame:
    """Only the rows that `mark_likely` marks."""
    return mark_likely(df, key, keys, "_likely", count).where("_likely").drop("_likely")
