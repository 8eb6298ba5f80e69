"""Declared schemas of the stored tables and readers and writers for them.

Every read applies the declared schema explicitly, so a table is never typed
by inference, and a missing table or a missing column fails before any work
is done.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_SOURCES = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("holder_engagement", T.IntegerType()),
        T.StructField("closer_engagement", T.IntegerType()),
        T.StructField("impression_interaction", T.IntegerType()),
    ]
)

CONVERSIONS = T.StructType(
    [
        T.StructField("conv_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("conv_date", T.StringType()),
        T.StructField("conv_time", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

SESSION_COSTS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

SCORER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

ATTRIBUTION_CUSTOMER_JOURNEY = T.StructType(
    [
        T.StructField("conv_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("ihc", T.DoubleType()),
    ]
)

CHANNEL_REPORTING = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("ihc", T.DoubleType()),
        T.StructField("ihc_revenue", T.DoubleType()),
    ]
)

JOURNEY_ROW = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("channel_label", T.StringType()),
        T.StructField("holder_engagement", T.IntegerType()),
        T.StructField("closer_engagement", T.IntegerType()),
        T.StructField("impression_interaction", T.IntegerType()),
        T.StructField("conversion_id", T.StringType()),
        T.StructField("conversion", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

INPUT_TABLES = {
    "session_sources": SESSION_SOURCES,
    "conversions": CONVERSIONS,
    "session_costs": SESSION_COSTS,
    "scorer_responses": SCORER_RESPONSES,
}

OUTPUT_TABLES = {
    "attribution_customer_journey": ATTRIBUTION_CUSTOMER_JOURNEY,
    "channel_reporting": CHANNEL_REPORTING,
}


class MissingInputError(ValueError):
    """An input table is absent or lacks a declared column."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables whose stored columns were already checked, keyed by path and the
# modification time and size of its files, so a changed file is checked again.
_CHECKED: set[tuple] = set()


def _signature(spark: SparkSession, path: str) -> tuple | None:
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return None
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (path, status.getModificationTime(), summary.getLength(), summary.getFileCount())


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    The stored schema is checked first, so an absent table or column raises
    ``MissingInputError`` instead of silently reading nulls. Reading a
    footer schema costs a Spark job, so a table already checked in this
    process is not checked again unless its files changed.
    """
    schema = INPUT_TABLES[name]
    path = table_path(base, name)
    sig = _signature(spark, path)
    if sig is None:
        raise MissingInputError(f"table {name} is missing at {path}")
    if sig not in _CHECKED:
        try:
            stored = spark.read.parquet(path).schema
        except Exception as exc:
            raise MissingInputError(f"table {name} cannot be read at {path}: {exc}") from exc
        have = {f.name for f in stored.fields}
        missing = [f.name for f in schema.fields if f.name not in have]
        if missing:
            raise MissingInputError(f"table {name} lacks declared columns {missing}")
        _CHECKED.add(sig)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, base: str, names=None) -> dict[str, DataFrame]:
    """Read several stored tables; every one is checked before any is used."""
    names = list(names or INPUT_TABLES)
    return {name: read_table(spark, base, name) for name in names}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Run outputs and streaming checkpoints go below it, so they live on storage
    every executor can reach. Where the setting is missing, a local session
    uses a folder below its warehouse; a cluster has to name one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/touchcredit-shared"
    return base.rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps read only the columns they need, see the same rows even where
    the plan is not repeatable, and survive the loss of an executor. Spark
    also knows the size of what was written when it picks a join.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A fresh folder for one run's outputs, never reused by another run."""
    base = (root or f"{shared_dir(spark)}/touchcredit-runs").rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def create_tables(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Create the five tables as empty Parquet folders where they are missing.

    Safe to repeat: an existing table is left untouched. Returns the path of
    each table.
    """
    paths = {}
    for name, schema in {**INPUT_TABLES, **OUTPUT_TABLES}.items():
        if name == "scorer_responses":
            continue
        path = f"{warehouse.rstrip('/')}/{name}"
        paths[name] = path
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return paths


def file_system(spark: SparkSession, path: str):
    """The file system that a path belongs to, and the path as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def overwrite_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Replace a Parquet table in full and return it as read back."""
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_json_records(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write rows as a folder of JSON Lines files, nulls written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path, compression=compression)


def read_json_records(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False
) -> DataFrame:
    """Read JSON Lines (or, with ``multiline``, JSON array files) with a schema."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)
