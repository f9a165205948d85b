"""Join and lineage helpers shared by the operators.

Lookup joins against per-user or per-employee tables are the common shape in
this library: a large document table on one side, a table keyed by user on
the other. Owners are heavily skewed (one user can own a third of all
quotations), so a shuffle join would put that user's rows in one task.
`join_bounded` counts the small side first and broadcasts it only when the
count proves it small; above the bound it falls back to a shuffle join and
relies on adaptive execution to split skewed partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is broadcast to every task. A per-user
# flag row is well under 100 bytes, so this bound keeps broadcasts under a
# few hundred megabytes.
MAX_BROADCAST_ROWS = 2_000_000

# Rows of a table that one task gets on average when the table is dealt by key.
ROWS_PER_TASK = 200_000


def join_bounded(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `large` to `small`, broadcasting `small` only after counting it.

    The small side is persisted before it is counted, so the count and the
    join read it once. Above `max_rows` the join is an ordinary shuffle join
    (adaptive execution splits skewed partitions of `large`).
    """
    return large.join(bounded_side(small, max_rows), on, how)


def bounded_side(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`small` marked for broadcast if counting proves it at most `max_rows` rows.

    The side is persisted first, so the count and later joins read it once.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """`rows` dealt by `key` over partitions whose number grows with the rows.

    Joins and groups by that key then keep this partitioning, so what a task
    holds doesn't grow with the table. Groups of few rows would else be gathered
    per input split first, which takes memory and spares no shuffle. Rows that
    one task can hold stay where they are.
    """
    parts = -(-rows.count() // ROWS_PER_TASK)
    if parts <= 1:
        return rows
    return rows.repartition(max(parts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's reliable checkpoint folder, or None when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame, cut_lineage: bool = True) -> DataFrame:
    """Compute `df` once, and cut its lineage where asked and the cluster allows it.

    With `cut_lineage` and a checkpoint folder configured, the result is
    written there (reliable: it survives the loss of the executors that
    computed it); it is cached first so that writing the checkpoint does not
    compute it a second time. Otherwise it is persisted to memory and disk;
    a lost block is then recomputed from its lineage.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if cut_lineage and checkpoint_dir(df.sparkSession):
        written = cached.checkpoint(eager=True)
        cached.unpersist()
        return written
    cached.count()
    return cached
