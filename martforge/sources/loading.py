"""Typed loads of raw tables and of the status lookup.

A raw load checks every row against the declared schema in the same pass
that writes it: rows that fit go to the typed table, rows that break it go
to a quarantine segment of the same stored table with the reason, and both
are published in one commit.  Nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from martforge.operators.quality import union_all
from martforge.sources.tables import StoredTable

REASON = "_reject_reason"
# On rejected rows: the table they were meant for, and the row as it came.
TABLE_NAME, RAW_ROW = "_table_name", "_raw_row"
LOADED, REJECTED = "loaded", "rejected"


def _problems(schema: StructType, required: set[str], max_lengths: dict[str, int]) -> list[Column]:
    """One expression per possible fault; each is NULL when the row is fine."""
    faults = []
    for field in schema.fields:
        c = F.col(field.name)
        typed = c.try_cast(field.dataType)
        faults.append(F.when(c.isNotNull() & typed.isNull(), F.lit(f"{field.name}: not a {field.dataType.simpleString()}")))
        if field.name in required:
            faults.append(F.when(c.isNull(), F.lit(f"{field.name}: missing")))
        if field.name in max_lengths:
            limit = max_lengths[field.name]
            faults.append(F.when(F.length(c.cast("string")) > limit, F.lit(f"{field.name}: longer than {limit}")))
    return faults


def with_reject_reason(
    raw: DataFrame, schema: StructType, required: set[str], max_lengths: dict[str, int] | None = None
) -> DataFrame:
    """Rows cast to ``schema``, plus the reasons a row breaks it and its original values (NULL when it fits)."""
    faults = _problems(schema, required, max_lengths or {})
    reason = F.concat_ws("; ", F.filter(F.array(*faults), lambda x: x.isNotNull()))
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    rejected = reason != ""
    return raw.select(
        *typed, F.when(rejected, reason).alias(REASON), F.when(rejected, F.to_json(F.struct(*raw.columns))).alias(RAW_ROW)
    )


def load_raw(
    raw: DataFrame,
    schema: StructType,
    target: StoredTable,
    label: str,
    required: set[str],
    max_lengths: dict[str, int] | None = None,
) -> int:
    """Replace the typed table at ``target`` with the rows of ``raw`` that fit ``schema``.

    Rows that break it are kept in the quarantine segment with their table,
    reason and original values.  One pass writes both; the commit publishes
    both.  Returns how many rows that pass has read from the source.
    """
    seen = Observation()
    counted = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
    table_name = F.when(F.col(REASON).isNotNull(), F.lit(target.root.rpartition("/")[2]))
    flagged = with_reject_reason(counted, schema, required, max_lengths).withColumn(TABLE_NAME, table_name)
    split = StoredTable(
        target.spark,
        target.root,
        period_of=lambda df: F.when(F.col(REASON).isNull(), F.lit(LOADED)).otherwise(F.lit(REJECTED)),
        layout="as_is",
    )
    split.replace_all(flagged, label, comment=f"typed load; rejected rows are in the {REJECTED!r} segment")
    return seen.get["rows"]


def loaded_rows(target: StoredTable, schema: StructType) -> DataFrame:
    """The typed table: rows of the last load that fit the schema."""
    return target.read(periods=[LOADED]).select(*[f.name for f in schema.fields])


def quarantined_rows(target: StoredTable) -> DataFrame:
    """Rows of the last load that broke the schema, with their table, reason and original values."""
    return target.read(periods=[REJECTED])


def load_counts(targets: dict[str, StoredTable], rows_read: dict[str, int]) -> DataFrame:
    """Per loaded table: rows read from the source, and rows found in the stored segments."""
    frames = []
    for name, table in targets.items():
        snap = table.snapshot()
        frames.append(
            table.read(snapshot=snap)
            .agg(
                F.lit(rows_read[name]).cast("long").alias("rows_read"),
                F.count(F.when(F.col(REASON).isNull(), F.lit(1))).alias("rows_loaded"),
                F.count(F.when(F.col(REASON).isNotNull(), F.lit(1))).alias("rows_rejected"),
            )
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected")
        )
    return union_all(frames)


SEED_SCHEMA = StructType(
    [
        StructField("order_status", StringType()),
        StructField("status_group", StringType()),
        StructField("is_terminal", BooleanType()),
    ]
)


class SeedError(ValueError):
    """Raised when a lookup breaks its declared types, lengths or key."""


def read_seed(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a lookup as text from CSV with a header, or from Parquet."""
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    return spark.read.parquet(path)


def check_seed(seed: DataFrame, key: str = "order_status", max_length: int = 20) -> None:
    """Raise ``SeedError`` unless every value fits its type and length and ``key`` is a unique key.

    One aggregate pass decides all of it.
    """
    faults = []
    for f in SEED_SCHEMA.fields:
        c = F.col(f.name)
        typed = (c.cast("string") if f.dataType == BooleanType() else c).try_cast(f.dataType)
        faults.append(F.count(F.when(c.isNotNull() & typed.isNull(), F.lit(1))).alias(f"type_{f.name}"))
        if isinstance(f.dataType, StringType):
            faults.append(F.count(F.when(F.length(c) > max_length, F.lit(1))).alias(f"length_{f.name}"))
    faults.append(F.count(F.when(F.col(key).isNull(), F.lit(1))).alias(f"null_{key}"))
    faults.append((F.count(F.col(key)) - F.count_distinct(F.col(key))).alias(f"repeated_{key}"))
    counts = seed.agg(*faults).first().asDict()
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise SeedError(f"lookup rejected: {bad}")


def load_seed(seed: DataFrame, target: StoredTable, label: str) -> DataFrame:
    """Check the lookup, then store it typed; a failed check writes nothing."""
    check_seed(seed)
    typed = seed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SEED_SCHEMA.fields])
    target.replace_all(typed, label, comment="Order status lookup: group and terminal flag per status.")
    return target.read()
