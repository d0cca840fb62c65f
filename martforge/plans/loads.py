"""Load jobs: typed raw tables with a quarantine, and the status lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.schemas import NULLABLE_RAW_COLUMNS, RAW_MAX_LENGTHS, RAW_SCHEMAS, RAW_TABLES
from martforge.sources.loading import load_counts, load_raw, load_seed, read_seed
from martforge.sources.raw import table_path
from martforge.sources.storage import new_workspace
from martforge.sources.tables import StoredTable


def load_raw_tables(spark: SparkSession, location: str, warehouse: str) -> tuple[dict[str, StoredTable], dict[str, int]]:
    """Load each raw table as found at ``location`` into ``warehouse/raw/<table>``; the tables and their rows read."""
    targets, rows_read = {}, {}
    for name in RAW_TABLES:
        schema = RAW_SCHEMAS[name]
        required = {f.name for f in schema.fields if (name, f.name) not in NULLABLE_RAW_COLUMNS}
        lengths = {col: n for (table, col), n in RAW_MAX_LENGTHS.items() if table == name}
        target = StoredTable(spark, f"{warehouse}/raw/{name}")
        raw = spark.read.parquet(table_path(location, name))
        rows_read[name] = load_raw(raw, schema, target, f"load {name}", required, lengths)
        targets[name] = target
    return targets, rows_read


def load_raw_sources(spark: SparkSession, location: str) -> DataFrame:
    """Load the five raw tables with declared types; report rows read, loaded and rejected."""
    return load_counts(*load_raw_tables(spark, location, new_workspace(spark, "load_raw_sources")))


def load_status_seed(spark: SparkSession, location: str) -> DataFrame:
    """Load the order-status lookup as a stored table, failing on a bad or repeated status."""
    target = StoredTable(spark, f"{new_workspace(spark, 'load_status_seed')}/order_status_seed")
    return load_seed(read_seed(spark, table_path(location, "order_status_seed")), target, "load order_status_seed")


# The same loads stated in SQL, for comparison in tests.
LOAD_STATUS_SEED_SQL = "select order_status, status_group, is_terminal from order_status_seed"


def _load_counts_sql() -> str:
    parts = []
    for name in RAW_TABLES:
        faults = [f"{f.name} is null" for f in RAW_SCHEMAS[name].fields if (name, f.name) not in NULLABLE_RAW_COLUMNS]
        faults += [f"length({col}) > {n}" for (table, col), n in RAW_MAX_LENGTHS.items() if table == name]
        bad = " or ".join(faults)
        parts.append(
            f"select '{name}' as table_name, count(*)::bigint as rows_read, "
            f"(count(*) filter (where not coalesce({bad}, false)))::bigint as rows_loaded, "
            f"(count(*) filter (where coalesce({bad}, false)))::bigint as rows_rejected from {name}"
        )
    return " union all ".join(parts)


LOAD_RAW_SOURCES_SQL = _load_counts_sql()
