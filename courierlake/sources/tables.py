"""Fixed schemas of the input tables and their readers.

Schemas are never inferred: a job that reads a table with a missing or
mistyped column must fail before it computes anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courierlake.sources import storage

SCHEMAS: dict[str, str] = {
    "order_info": (
        "id bigint, ff_order_id bigint, contragent_n bigint, time_from string, time_to string, "
        "delivery_date timestamp_ntz, recipient_name string, recipient_phone string, "
        "recipient_phone2 string, recipient_email string, total_value decimal(18,2), "
        "estimated_value decimal(18,2), is_normalized int, courier_service int, "
        "is_placed_in_cs int, fd timestamp_ntz, td timestamp_ntz"
    ),
    "doc_out": "n bigint, status int, amount int, fd timestamp_ntz, td timestamp_ntz",
    "courier_params": "ff_order_info_id bigint, service_type int, fd timestamp_ntz, td timestamp_ntz",
    "client_props": (
        "client_n bigint, client_prop_items_n int, val_str string, fd timestamp_ntz, td timestamp_ntz"
    ),
    "client_settings": (
        "name string, contragent_n bigint, value string, fd timestamp_ntz, td timestamp_ntz"
    ),
    "delivery_info": (
        "n bigint, ff_order_info_id bigint, up int, normalized_status string, "
        "delivery_tracking string, is_finalized int, return_created timestamp_ntz, "
        "return_tracking string, fd timestamp_ntz, td timestamp_ntz"
    ),
    "order_items": "order_number bigint, code string, name string, amount int, price decimal(18,2)",
    "courier_answers": "run_id int, order_number bigint, received_at timestamp_ntz, body string",
    "delivery_acks": "batch_id int, order_number string, tracking string",
    "status_docs": (
        "doc_id bigint, delivery_n bigint, received_at timestamp_ntz, landed_at timestamp_ntz, body string"
    ),
    "delivery_zones": (
        "zone_id bigint, courier_service int, name string, ring array<struct<lon: int, lat: int>>, "
        "fd timestamp_ntz, td timestamp_ntz"
    ),
    "request_archive": (
        "request_id bigint, contragent_n bigint, sent_at timestamp_ntz, shippingtimefrom string, shippingdate string, "
        "phone1 string, email string, summa decimal(18,2), service int, seats int, answered_at timestamp_ntz, answer string"
    ),
    "order_addresses": (
        "n bigint, ff_order_info_id bigint, address string, lon int, lat int, fd timestamp_ntz, td timestamp_ntz"
    ),
}

# The six tables whose rows carry a validity range [fd, td].
VERSIONED_TABLES = (
    "order_info",
    "doc_out",
    "courier_params",
    "client_props",
    "delivery_info",
    "client_settings",
)


def schema_of(table: str) -> StructType:
    """The fixed Spark schema of ``table``."""
    return StructType.fromDDL(SCHEMAS[table])


def table_path(spark: SparkSession, base: str, table: str) -> str:
    """Location of ``table`` under ``base``: ``<base>/<table>.parquet`` or ``<base>/<table>``."""
    single = os.path.join(base, f"{table}.parquet")
    if storage.exists(spark, single):
        return single
    return os.path.join(base, table)


def _check_columns(df: DataFrame, table: str) -> None:
    expected = schema_of(table)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))


def scan_table(spark: SparkSession, base: str, table: str, strict: bool = True) -> DataFrame:
    """Read ``table`` from ``base`` with its fixed schema.

    With ``strict`` the file's own schema is compared with the fixed one
    first (a footer read, no data scan), so a missing or mistyped column
    fails the job instead of silently reading NULLs.
    """
    path = table_path(spark, base, table)
    if strict:
        key = (id(spark.sparkContext), path)
        if key not in _CHECKED:
            _check_columns(spark.read.parquet(path), table)
            _CHECKED.add(key)
    return spark.read.schema(schema_of(table)).parquet(path)


# Table paths whose stored schema was already checked in this Spark application.
_CHECKED: set[tuple[int, str]] = set()


def scan_versioned_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one of the versioned tables (rows valid over ``[fd, td]``)."""
    if table not in VERSIONED_TABLES:
        raise ValueError(f"{table} is not a versioned table")
    return scan_table(spark, base, table)


# A common size of a row group: with less than this a core, some cores may have nothing to read.
SPREAD_BELOW = 128 * 1024 * 1024


class Tables:
    """Lazily read input tables of one folder, each at most once per instance.

    ``instead`` has other versions of single tables, such as a job's own.
    """

    def __init__(self, spark: SparkSession, base: str, strict: bool = True, instead: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.strict = strict
        self._given = frozenset(instead or ())
        self._cache: dict[str, DataFrame] = dict(instead or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = scan_table(self.spark, self.base, table, self.strict)
        return self._cache[table]

    def spread(self, table: str) -> DataFrame:
        """``table`` for costly work on each row, such as parsing.

        A row group is read by one task, and a small table may be a single
        one.  So a table with less than ``SPREAD_BELOW`` bytes a core is dealt
        to all cores first; a larger one is read where it lies.
        """
        rows = self[table]
        cores = self.spark.sparkContext.defaultParallelism
        given = table in self._given
        return rows if given or storage.size(self.spark, table_path(self.spark, self.base, table)) >= cores * SPREAD_BELOW else rows.repartition(cores)

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        return self[table]
