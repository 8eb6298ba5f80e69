"""Structured Streaming versions of the cleaning, journey, cost, traffic,
audit and credit jobs.

Every stream reads its tables with the declared schema and validates rows. A copy
that arrives much later is still recognised, no row is ever dropped for being
late, and where two inputs are joined either side may arrive first:

- clean tables and journey rows drop repeats with a keyed ``dropDuplicates`` and use
  stream-stream joins, whose state keeps every key seen (no watermark);
- the cost, traffic and native reports keep arrived rows in files and join these in
  each micro-batch, for all rows that share a session or visitor with the new ones.

Results:

- append-only outputs (clean sessions, journey rows, quarantine) go to
  Parquet file sinks, which are exactly-once with the checkpoint;
- aggregates run in update mode; each micro-batch's changed rows are
  written to ``<table>/changes/batch=<id>`` by ``foreachBatch``. A replayed
  micro-batch rewrites the same folder with the same rows, so restarts
  neither lose nor repeat output. ``read_latest`` resolves the newest value
  of every key, which is the current result table. Every
  ``COMPACT_EVERY`` micro-batches a step first writes a snapshot of the
  newest rows of the batches before it; readers take the newest complete
  snapshot plus only the change folders from it on (partition pruning), so
  resolving the current table does not grow with the age of the stream.

Checkpoints live under the run folder, on the shared storage named by
``spark.checkpoint.dir`` unless the caller passes another folder. The
registered jobs process everything available (``availableNow``) and return
the final result table; the same builders run continuously with any other
trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.functions.expressions import (
    EXACT,
    parse_timestamp,
    stable_sum,
    units,
    units_to_double,
)
from touchcredit.operators import responses as resp_ops
from touchcredit.operators.cleaning import (
    CONVERSION_COLUMNS,
    SESSION_COLUMNS,
    WHOLE_ROW_JSON,
    clean_conversions,
    failing_rows,
    valid_sessions,
)
from touchcredit.operators.journey_stats import channel_traffic
from touchcredit.operators.journeys import JOURNEY_COLUMNS, journey_frame
from touchcredit.operators.native_scoring import SCORED_COLUMNS, score_journeys
from touchcredit.operators.reporting import reported_sessions, rounded_measures, session_cost_rows, with_kpis
from touchcredit.sources.tables import INPUT_TABLES, JOURNEY_ROW, is_folder, new_run_dir, table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream in arrival order, with the declared schema: the
    files of the folder ``<name>.parquet`` if there is one, else the files named
    ``<name>*.parquet``."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        tables_dir = path
    else:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)


def _run(queries) -> None:
    """Start the given (name, DataStreamWriter) pairs, wait for all to finish
    the available input, and raise the first failure."""
    started = [w.start() for w in queries]
    try:
        for q in started:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))
    finally:
        for q in started:
            if q.isActive:
                q.stop()


def _writer(df: DataFrame, mode: str, checkpoint: str, trigger: dict | None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


# Micro-batches between snapshots of a change log.
COMPACT_EVERY = 50


def _complete_snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batch ids ``upto`` of the snapshots of a change log whose write
    finished (a ``_SUCCESS`` marker is present)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{path}/snapshots")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("upto=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        ):
            found.append(int(name[len("upto="):]))
    return found


def read_log(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The rows of every key's newest micro-batch in a change log (only
    micro-batches before ``before`` when given), with ``__batch`` kept.

    Starts from the newest complete snapshot at or before ``before`` and
    reads only the change folders from it on."""
    log = spark.read.parquet(f"{path}/changes")
    if before is not None:  # a replayed micro-batch replaces its own folder while earlier ones are read
        log = log.where(F.col("batch").cast("bigint") < before)
    snaps = [u for u in _complete_snapshots(spark, path) if before is None or u <= before]
    if snaps:
        upto = max(snaps)
        snap = spark.read.parquet(f"{path}/snapshots/upto={upto:012d}")
        log = log.where(F.col("batch").cast("bigint") >= upto).drop("batch").unionByName(snap)
    else:
        log = log.drop("batch")
    newest = Window.partitionBy(*keys)
    return log.withColumn("__last", F.max("__batch").over(newest)).where(
        F.col("__batch") == F.col("__last")
    ).drop("__last")


def compact_log(spark: SparkSession, path: str, keys: list[str], batch_id: int, every: int | None = None) -> None:
    """Snapshot the change log as of the micro-batches before ``batch_id``
    when ``batch_id`` is a multiple of ``every``. A replayed batch rewrites
    the same snapshot from the same earlier batches (idempotent)."""
    every = every or COMPACT_EVERY
    if batch_id <= 0 or batch_id % every or not _has_changes(spark, path):
        return
    read_log(spark, path, keys, before=batch_id).write.mode("overwrite").parquet(
        f"{path}/snapshots/upto={batch_id:012d}"
    )


def change_log_sink(path: str, keys: list[str]):
    """foreachBatch function writing a micro-batch's changed rows to its own
    folder; rewriting the same batch id replaces the folder (idempotent)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        compact_log(batch.sparkSession, path, keys, batch_id)
        batch.withColumn("__batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/changes/batch={batch_id:012d}"
        )

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current table of a change log: the newest row of every key
    (only changes of micro-batches before ``before`` when given)."""
    return read_log(spark, path, keys, before).drop("__batch")


def _has_changes(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/changes")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def add_to_sums(change: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Add a micro-batch's amounts to the sums kept in a change log.

    The new sums of the rows that change are written as this micro-batch's change.
    A replay reads the same earlier state, so it writes the same change (idempotent).
    Keys compare null-safely, so a null channel is its own group; a sum stays null
    until something is added to it."""
    spark = change.sparkSession
    compact_log(spark, path, keys, batch_id)
    measures = [c for c in change.columns if c not in keys]
    sums = change.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    if batch_id > 0 and _has_changes(spark, path):
        prev = read_latest(spark, path, keys, before=batch_id).select(
            *[F.col(k).alias(f"__p_{k}") for k in keys], *[F.col(m).alias(f"__p_{m}") for m in measures]
        )
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).eqNullSafe(F.col(f"__p_{k}"))
        # All changes keep one type: adding decimals would take a place off them.
        types = {m: sums.schema[m].dataType for m in measures}
        sums = sums.join(prev, cond, "left").select(
            *keys, *[F.coalesce((F.col(m) + F.col(f"__p_{m}")).cast(t), F.col(m), F.col(f"__p_{m}")).alias(m) for m, t in types.items()]
        )
    sums.withColumn("__batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{path}/changes/batch={batch_id:012d}"
    )


def _valid_sessions(src: DataFrame) -> DataFrame:
    ts = parse_timestamp("event_date", "event_time")
    return src.select(*SESSION_COLUMNS, ts.alias("event_ts")).where(F.col("event_ts").isNotNull())


def _valid_conversions(src: DataFrame) -> DataFrame:
    ts = parse_timestamp("conv_date", "conv_time")
    return src.select(*CONVERSION_COLUMNS, ts.alias("conv_ts")).where(F.col("conv_ts").isNotNull())


def _quarantine(src: DataFrame, name: str) -> DataFrame:
    return failing_rows(src, name).drop("row").dropDuplicates(["table_name", "row_key", "reason"])


def _out(spark: SparkSession, label: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else new_run_dir(spark, label)


# ---------------------------------------------------------------- sessions

def stream_clean_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean sessions appended to a table as they stream in; each session_id
    once, invalid rows to the quarantine table."""
    out = _out(spark, "stream_clean_sessions", output_dir)
    src = table_stream(spark, tables_dir, "session_sources", max_files_per_trigger)
    clean = _valid_sessions(src).dropDuplicates(["session_id"])
    _run(
        [
            _writer(clean, "append", f"{out}/_checkpoints/clean", trigger).format("parquet").option(
                "path", f"{out}/session_sources_clean"
            ),
            _writer(_quarantine(src, "session_sources"), "append", f"{out}/_checkpoints/quarantine", trigger)
            .format("parquet")
            .option("path", f"{out}/quarantine"),
        ]
    )
    return spark.read.parquet(f"{out}/session_sources_clean")


def stream_conversion_revenue(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running orders and revenue per conversion date, each conv_id once."""
    out = _out(spark, "stream_conversion_revenue", output_dir)
    src = table_stream(spark, tables_dir, "conversions", max_files_per_trigger)
    per_day = (
        _valid_conversions(src)
        .dropDuplicates(["conv_id"])
        .groupBy(F.col("conv_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_conversions"),
            stable_sum("revenue").alias("__revenue"),
            F.count_if(F.col("revenue").isNull()).alias("n_null_revenue"),
        )
    )
    _run([_writer(per_day, "update", f"{out}/_checkpoints/agg", trigger).foreachBatch(change_log_sink(f"{out}/result", ["date"]))])
    return read_latest(spark, f"{out}/result", ["date"]).select(
        "date",
        "n_conversions",
        F.coalesce(units_to_double("__revenue"), F.lit(0.0)).alias("revenue"),
        "n_null_revenue",
    )


STREAM_CONVERSION_REVENUE_SQL = """
SELECT conv_date AS date, count(*) AS n_conversions, coalesce(sum(revenue), 0.0) AS revenue,
       count(*) FILTER (WHERE revenue IS NULL) AS n_null_revenue
FROM clean_conversions GROUP BY conv_date
"""


# ---------------------------------------------------------------- reports over all arrived rows

REPORT_KEYS = ["channel_name", "date"]


def _arrivals_writer(spark: SparkSession, tables_dir: str, out: str, names: list[str], update, trigger: dict | None, max_files_per_trigger: int | None):
    """The stream that keeps the rows of some inputs below ``out`` and has ``update`` bring a report up to date.

    Each micro-batch's rows are stored first; then ``update(*tables, batch_id)`` gets each
    input as arrived so far, with the ``batch`` that brought a row. So the inputs meet in
    ordinary joins over stored files, and the stream holds no state in memory, however many
    rows have arrived. A replayed micro-batch rewrites its own rows.
    """
    store = f"{out}/arrivals"
    inputs = [table_stream(spark, tables_dir, name, max_files_per_trigger).withColumn("table_name", F.lit(name)) for name in names]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), inputs)

    def step(batch: DataFrame, batch_id: int) -> None:
        tables = []
        for name in names:  # one by one: a single partitioned write would sort all rows first
            own = batch.where(F.col("table_name") == name).select(INPUT_TABLES[name].names)
            own.write.mode("overwrite").parquet(f"{store}/batch={batch_id:012d}/table_name={name}")
        for name in names:
            kept = T.StructType([*INPUT_TABLES[name].fields, T.StructField("batch", T.LongType()), T.StructField("table_name", T.StringType())])
            arrived = batch.sparkSession.read.schema(kept).parquet(store)
            tables.append(arrived.where((F.col("table_name") == name) & (F.col("batch") <= batch_id)).drop("table_name"))
        update(*tables, batch_id)

    return _writer(rows, "append", f"{out}/_checkpoints/arrivals", trigger).foreachBatch(step)


def _change(amounts, tables: list[DataFrame], key: str, batch_id: int) -> DataFrame:
    """What a micro-batch changes in the sums of ``amounts(*tables)``, rows of amounts per channel and date.

    Amounts may depend on all rows that share a ``key``. So the keys of the new rows are
    counted twice, with and without this micro-batch, and the old amounts are taken off.
    """
    if batch_id == 0:
        return amounts(*tables)
    new = reduce(DataFrame.union, [t.where(F.col("batch") == batch_id).select(F.col(key).alias("__new")) for t in tables]).distinct()
    touched = [t.join(new, F.col(key).eqNullSafe(F.col("__new")), "left_semi") for t in tables]
    now, before = amounts(*touched), amounts(*[t.where(F.col("batch") < batch_id) for t in touched])
    taken_off = [(-F.col(c)).cast(now.schema[c].dataType).alias(c) for c in before.columns if c not in REPORT_KEYS]
    return now.unionByName(before.select(*REPORT_KEYS, *taken_off))


def _spent(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Costs of valid sessions, to be added to a report."""
    rows = session_cost_rows(reported_sessions(valid_sessions(sessions, ["session_id", "channel_name", "event_date"])), costs)
    return rows.select("channel_name", F.col("event_date").alias("date"), units("cost").alias("__cost"))


def stream_channel_daily_cost(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-channel daily cost kept current while sessions and cost rows stream in."""
    out = _out(spark, "stream_channel_daily_cost", output_dir)

    def update(sessions: DataFrame, costs: DataFrame, batch_id: int) -> None:
        add_to_sums(_change(_spent, [sessions, costs], "session_id", batch_id), f"{out}/result", REPORT_KEYS, batch_id)

    _run([_arrivals_writer(spark, tables_dir, out, ["session_sources", "session_costs"], update, trigger, max_files_per_trigger)])
    return read_latest(spark, f"{out}/result", REPORT_KEYS).select(*REPORT_KEYS, units_to_double("__cost").alias("cost"))


TRAFFIC_MEASURES = ["n_sessions", "n_users", "n_holder", "n_closer", "n_impression", "n_costed", "n_null_cost"]


def _session_counts(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    # Dealt out by session first, so that one shuffle serves dropping repeats and joining costs.
    columns = ["session_id", "channel_name", "event_date", "holder_engagement", "closer_engagement", "impression_interaction"]
    rows = valid_sessions(sessions, columns).drop("event_ts").repartition("session_id").distinct()
    return channel_traffic(rows, costs, count_users=False)


def _user_counts(sessions: DataFrame) -> DataFrame:
    visits = valid_sessions(sessions).select("channel_name", F.col("event_date").alias("date"), "user_id").distinct()
    return visits.groupBy(*REPORT_KEYS).agg(F.count("user_id").alias("n_users"))


def stream_channel_traffic(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live per-channel daily traffic counts.

    Sessions and their cost rows are counted by session, distinct users by user: a
    micro-batch changes only the counts of sessions and users that it brings.
    """
    out = _out(spark, "stream_channel_traffic", output_dir)

    def update(sessions: DataFrame, costs: DataFrame, batch_id: int) -> None:
        counts = _change(_session_counts, [sessions, costs], "session_id", batch_id)
        users = _change(_user_counts, [sessions], "user_id", batch_id)
        add_to_sums(counts.unionByName(users, allowMissingColumns=True), f"{out}/result", REPORT_KEYS, batch_id)

    _run([_arrivals_writer(spark, tables_dir, out, ["session_sources", "session_costs"], update, trigger, max_files_per_trigger)])
    return read_latest(spark, f"{out}/result", REPORT_KEYS).select(*REPORT_KEYS, *TRAFFIC_MEASURES)


# ---------------------------------------------------------------- journeys

# Partitions over which a visitor's sessions are spread in the join with orders.
VISITOR_PARTS = 8


def journey_row_stream(sessions: DataFrame, conversions: DataFrame, parts: int = VISITOR_PARTS) -> DataFrame:
    """Journey rows from two streams: each (conversion, session) pair once,
    emitted when the second of the two arrives, with no time limit between.

    Sessions of one visitor are dealt to ``parts`` state partitions and each
    order is held in all of them, so a visitor with a large share of the
    sessions doesn't fill one partition. Orders are few beside sessions.
    """
    s = _valid_sessions(sessions).dropDuplicates(["session_id"]).select(
        "session_id",
        F.col("user_id").alias("s_user"),
        F.col("channel_name").alias("channel_label"),
        "holder_engagement",
        "closer_engagement",
        "impression_interaction",
        "event_ts",
        "event_date",
        F.concat("event_date", F.lit(" "), "event_time").alias("timestamp"),
        _bucket_of("session_id", parts).alias("s_part"),
    )
    c = _valid_conversions(conversions).dropDuplicates(["conv_id"]).select(
        F.col("conv_id").alias("conversion_id"), F.col("user_id").alias("c_user"), "conv_ts", "conv_date", "revenue",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("c_part"),
    )
    pairs = s.join(c, (F.col("s_user") == F.col("c_user")) & (F.col("s_part") == F.col("c_part")) & (F.col("event_ts") <= F.col("conv_ts")))
    return pairs.select(
        "session_id",
        "channel_label",
        "holder_engagement",
        "closer_engagement",
        "impression_interaction",
        "conversion_id",
        (F.col("event_ts") == F.col("conv_ts")).cast("int").alias("conversion"),
        "timestamp",
        F.col("s_user").alias("user_id"),
        "event_ts",
        "conv_ts",
        "event_date",
        "conv_date",
        "revenue",
    )


def stream_customer_journeys(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Journey rows appended to a table as sessions and conversions stream in."""
    out = _out(spark, "stream_customer_journeys", output_dir)
    sessions = table_stream(spark, tables_dir, "session_sources", max_files_per_trigger)
    conversions = table_stream(spark, tables_dir, "conversions", max_files_per_trigger)
    rows = journey_row_stream(sessions, conversions).select(*JOURNEY_COLUMNS)
    _run(
        [
            _writer(rows, "append", f"{out}/_checkpoints/journeys", trigger).format("parquet").option(
                "path", f"{out}/journeys"
            ),
            _writer(_quarantine(sessions, "session_sources"), "append", f"{out}/_checkpoints/q_sessions", trigger)
            .format("parquet")
            .option("path", f"{out}/quarantine_sessions"),
            _writer(_quarantine(conversions, "conversions"), "append", f"{out}/_checkpoints/q_conversions", trigger)
            .format("parquet")
            .option("path", f"{out}/quarantine_conversions"),
        ]
    )
    return spark.read.schema(JOURNEY_ROW).parquet(f"{out}/journeys")


# ---------------------------------------------------------------- scorer responses

AUDIT_COLUMNS = [
    "batch_id",
    "n_attempts",
    "accepted",
    "accepted_attempt",
    "n_score_rows",
    "n_failed_journeys",
    "last_status",
    "last_error",
]


def audit_aggregate(parsed: DataFrame) -> DataFrame:
    """Per-batch audit as an aggregate that a repeated response row cannot
    change: attempts are counted as distinct response ids, the rest are
    maxima."""
    acc_attempt = F.when(F.col("accepted"), F.col("attempt"))
    err_attempt = F.when(F.col("error").isNotNull(), F.col("attempt"))
    return parsed.groupBy("batch_id").agg(
        F.size(F.collect_set("response_id")).cast("bigint").alias("n_attempts"),
        F.bool_or("accepted").alias("accepted"),
        F.max(acc_attempt).alias("accepted_attempt"),
        F.coalesce(F.max_by(F.col("n_values"), acc_attempt), F.lit(0)).cast("int").alias("n_score_rows"),
        F.coalesce(F.max_by(F.col("n_failed_journeys"), acc_attempt), F.lit(0)).cast("int").alias("n_failed_journeys"),
        F.max_by(F.col("status"), F.col("attempt")).cast("int").alias("last_status"),
        F.max_by(F.col("error"), err_attempt).alias("last_error"),
    )


def stream_scoring_audit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each request batch's attempts and outcome, updated as responses stream in."""
    out = _out(spark, "stream_scoring_audit", output_dir)
    parsed = resp_ops.parsed_responses(
        table_stream(spark, tables_dir, "scorer_responses", max_files_per_trigger)
    ).drop("__v", "body")
    agg = audit_aggregate(parsed)
    _run([_writer(agg, "update", f"{out}/_checkpoints/agg", trigger).foreachBatch(change_log_sink(f"{out}/result", ["batch_id"]))])
    return read_latest(spark, f"{out}/result", ["batch_id"]).select(*AUDIT_COLUMNS)


# Hash buckets of the score-row store (by request batch) and of its
# conversion index (by conversion) in the scorer credit stream.
SCORE_STORE_BUCKETS = 64


def _bucket_of(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets))


def _read_buckets(spark: SparkSession, store: str, hit: list, schema: T.StructType) -> DataFrame:
    """The rows of a ``batch=*/bucket=*`` store lying in the given buckets.

    The schema is given so that a store whose folders hold no rows yet
    still reads as an empty frame.
    """
    full = T.StructType(
        list(schema.fields) + [T.StructField("batch", T.StringType()), T.StructField("bucket", T.IntegerType())]
    )
    return (
        spark.read.schema(full)
        .option("basePath", store)
        .parquet(f"{store}/batch=*")
        .where(F.col("bucket").isin(hit))
        .drop("batch", "bucket")
    )


def _attribution_upsert(out: str, buckets: int = SCORE_STORE_BUCKETS):
    """foreachBatch step of the scorer credit stream.

    The micro-batch's score rows (with a marker row for an accepted attempt
    with no rows) are added to the score-row store, bucketed by request
    batch, and their (conversion, batch) pairs to an index bucketed by
    conversion; both writes are idempotent per batch id. The conversions in
    the request batches of this micro-batch are then re-derived from every
    batch that holds them: each batch's highest accepted attempt, the latest
    row per pair and the per-conversion rescale. Their credit is written as
    this micro-batch's change (a conversion left with no rows as a
    tombstone). Each lookup reads only the buckets of the batches or
    conversions involved; a bucket list has at most ``buckets`` entries.
    """
    store = f"{out}/score_rows"
    index = f"{out}/conversion_batches"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        compact_log(spark, f"{out}/attribution_customer_journey", ["conv_id"], batch_id)
        here = f"{store}/batch={batch_id:012d}"
        batch.withColumn("bucket", _bucket_of("batch_id", buckets)).repartition("bucket").write.mode(
            "overwrite"
        ).partitionBy("bucket").parquet(here)
        # Read back: another action on the batch frame would parse it again.
        row_schema = batch.schema
        written = spark.read.schema(
            T.StructType(list(row_schema.fields) + [T.StructField("bucket", T.IntegerType())])
        ).parquet(here)
        index_schema = T.StructType([batch.schema["conversion_id"], batch.schema["batch_id"]])
        (
            written.where(F.col("conversion_id").isNotNull())
            .select("conversion_id", "batch_id")
            .distinct()
            .withColumn("bucket", _bucket_of("conversion_id", buckets))
            .repartition("bucket")
            .write.mode("overwrite")
            .partitionBy("bucket")
            .parquet(f"{index}/batch={batch_id:012d}")
        )
        touched_batches = written.select("batch_id").distinct()
        hit = [r[0] for r in written.select("bucket").distinct().collect()]
        touched_convs = (
            _read_buckets(spark, store, hit, row_schema)
            .join(touched_batches, "batch_id", "left_semi")
            .where(F.col("conversion_id").isNotNull())
            .select("conversion_id")
            .distinct()
        )
        conv_hit = [r[0] for r in touched_convs.select(_bucket_of("conversion_id", buckets)).distinct().collect()]
        related_batches = (
            _read_buckets(spark, index, conv_hit, index_schema)
            .join(touched_convs, "conversion_id", "left_semi")
            .select("batch_id")
            .distinct()
        )
        batch_hit = [r[0] for r in related_batches.select(_bucket_of("batch_id", buckets)).distinct().collect()]
        related = (
            _read_buckets(spark, store, batch_hit, row_schema)
            .join(related_batches, "batch_id", "left_semi")
            .dropDuplicates(["response_id", "position"])
        )
        credit = resp_ops.normalize_score_rows(resp_ops.choose_score_rows(related)).join(
            touched_convs, "conversion_id", "left_semi"
        )
        current = credit.select(
            F.col("conversion_id").alias("conv_id"), "session_id", "ihc", F.lit(False).alias("__tombstone")
        )
        gone = (
            touched_convs.join(credit.select("conversion_id").distinct(), "conversion_id", "left_anti")
            .select(
                F.col("conversion_id").alias("conv_id"),
                F.lit(None).cast("string").alias("session_id"),
                F.lit(None).cast("double").alias("ihc"),
                F.lit(True).alias("__tombstone"),
            )
        )
        current.unionByName(gone).withColumn("__batch", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite"
        ).parquet(f"{out}/attribution_customer_journey/changes/batch={batch_id:012d}")

    return step


def stream_attribution_from_responses(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The scorer attribution table kept current as responses stream in; a
    later accepted attempt of a batch replaces the earlier one's credit and
    split journeys are rescaled over all their pieces."""
    out = _out(spark, "stream_attribution", output_dir)
    src = table_stream(spark, tables_dir, "scorer_responses", max_files_per_trigger)
    rows = resp_ops.exploded_score_rows(src, outer=True)
    # Only the marker row of an empty answer has a null key.
    rows = rows.withColumn("conversion_id", F.when(F.col("position").isNotNull(), resp_ops.id_key("conversion_id")))
    _run([_writer(rows, "append", f"{out}/_checkpoints/scores", trigger).foreachBatch(_attribution_upsert(out))])
    return (
        read_log(spark, f"{out}/attribution_customer_journey", ["conv_id"])
        .where(~F.col("__tombstone"))
        .select(resp_ops.id_of_key("conv_id").alias("conv_id"), "session_id", "ihc")
    )


# ---------------------------------------------------------------- native report

def native_report_writer(
    spark: SparkSession, tables_dir: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """The stream that keeps the native report below ``out`` current; call ``start`` on it.

    One stream carries all three inputs, so each micro-batch moves the report from one
    consistent state to the next. A new session changes the credit of its visitor's whole
    journeys, so these are scored with and without the new rows.
    """

    def update(sessions: DataFrame, conversions: DataFrame, costs: DataFrame, batch_id: int) -> None:
        held = []

        def earned(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
            # Scoring reads the rows twice, for the journeys' aggregates and for each row.
            rows = journey_frame(valid_sessions(sessions), clean_conversions(conversions), hot_source=sessions)
            rows = rows.select(*SCORED_COLUMNS, "channel_label", "event_date", "conv_revenue").persist()
            held.append(rows)
            return score_journeys(rows).where(F.col("channel_label").isNotNull()).select(
                F.col("channel_label").alias("channel_name"),
                F.col("event_date").alias("date"),
                units("ihc").alias("__ihc"),
                units(F.col("ihc") * F.col("conv_revenue")).alias("__rev"),
            )

        spent = _change(_spent, [sessions, costs], "session_id", batch_id)
        credit = _change(earned, [sessions, conversions], "user_id", batch_id)
        try:
            add_to_sums(spent.unionByName(credit, allowMissingColumns=True), f"{out}/channel_reporting", REPORT_KEYS, batch_id)
        finally:
            for rows in held:
                rows.unpersist()

    names = ["session_sources", "conversions", "session_costs"]
    return _arrivals_writer(spark, tables_dir, out, names, update, trigger, max_files_per_trigger)


def native_report(spark: SparkSession, out: str) -> DataFrame:
    """The native report below ``out`` as of the newest finished micro-batch, also while its stream runs."""
    sums = read_latest(spark, f"{out}/channel_reporting", REPORT_KEYS)
    zero = F.lit(0).cast(EXACT)
    sums = sums.select(*REPORT_KEYS, F.col("__cost").alias("cost"), F.coalesce("__ihc", zero).alias("ihc"), F.coalesce("__rev", zero).alias("ihc_revenue"))
    return with_kpis(rounded_measures(sums, REPORT_KEYS))


def stream_channel_report_native(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The native KPI report kept current while sessions, conversions and costs stream in."""
    out = _out(spark, "stream_report_native", output_dir)
    _run([native_report_writer(spark, tables_dir, out, trigger, max_files_per_trigger)])
    return native_report(spark, out)


# ---------------------------------------------------------------- quarantine

FAILING_ROW = "table_name string, row_key string, reason string, raw string, row string"


def quarantine_writer(spark: SparkSession, tables_dir: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """The stream that adds failing rows of all three inputs to the quarantine below ``out``; call ``start`` on it.

    A row is added by the micro-batch that first brings it. What is already in
    quarantine is looked up in the table itself, which holds failing rows only, so the
    stream keeps no state and a replayed micro-batch finds the same rows.
    """
    names = ["session_sources", "conversions", "scorer_responses"]
    failing = [failing_rows(table_stream(spark, tables_dir, name, max_files_per_trigger), name) for name in names]
    table = f"{out}/quarantine"

    def add(batch: DataFrame, batch_id: int) -> None:
        keys = ["table_name", "row_key", "reason"]
        new = batch.dropDuplicates(keys)
        if batch_id > 0:
            known = batch.sparkSession.read.schema(f"{FAILING_ROW}, arrival_batch bigint").parquet(table)
            new = new.join(known.where(F.col("arrival_batch") < batch_id).select(*keys), keys, "left_anti")
        new.write.mode("overwrite").parquet(f"{table}/arrival_batch={batch_id}")

    return _writer(reduce(DataFrame.unionByName, failing), "append", f"{out}/_checkpoints/quarantine", trigger).foreachBatch(add)


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine below ``out``: table_name, row_key, reason, raw, the whole row as JSON, and arrival_batch."""
    return spark.read.schema(f"{FAILING_ROW}, arrival_batch bigint").parquet(f"{out}/quarantine")


def rows_for_replay(quarantine: DataFrame, name: str) -> DataFrame:
    """The quarantined rows of one input table as they arrived, with the table's columns."""
    rows = quarantine.where(F.col("table_name") == name)
    return rows.select(F.from_json("row", INPUT_TABLES[name], WHOLE_ROW_JSON).alias("row")).select("row.*")


def stream_quarantine_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All failing rows of the three streamed inputs, each with the micro-batch that first brought it."""
    out = _out(spark, "stream_quarantine", output_dir)
    _run([quarantine_writer(spark, tables_dir, out, trigger, max_files_per_trigger)])
    return quarantined_rows(spark, out).drop("row")
