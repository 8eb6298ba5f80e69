"""Runnable jobs: each reads the stored tables under a folder and returns a
DataFrame.

Every job takes ``(spark, tables_dir)``; jobs that store results also take
``output_dir`` (default: a fresh folder below ``spark.checkpoint.dir``, the
cluster's shared storage) and return what they wrote, read back, so the
returned rows are the stored rows and the lineage is cut at the sink.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.expressions import stable_sum
from touchcredit.operators import (
    batching,
    checks,
    cleaning,
    cohorts,
    credit_model,
    erasure,
    greedy_batches,
    journey_stats,
    journeys,
    markov,
    model_comparison,
    native_scoring,
    reporting,
    responses,
)
from touchcredit.sources import publishing, tables
from touchcredit.sources.tables import (
    ATTRIBUTION_CUSTOMER_JOURNEY,
    CHANNEL_REPORTING,
    JOURNEY_ROW,
    new_run_dir,
    read_table,
    read_tables,
    stored,
)
from touchcredit.sources.export import export_kpi_csv

LOOKBACK_AS_OF = datetime(2026, 6, 15, 0, 0, 0)


class Inputs:
    """The stored tables of one folder and the cleaned frames derived from
    them, built lazily and shared by the jobs of one run."""

    def __init__(self, spark: SparkSession, tables_dir: str, names=None):
        self.spark = spark
        self.dir = tables_dir
        self.raw = read_tables(spark, tables_dir, names) if names else {}
        self._journeys = None

    def table(self, name: str) -> DataFrame:
        if name not in self.raw:
            self.raw[name] = read_table(self.spark, self.dir, name)
        return self.raw[name]

    @property
    def sessions(self) -> DataFrame:
        return self.table("session_sources")

    @property
    def conversions(self) -> DataFrame:
        return self.table("conversions")

    @property
    def costs(self) -> DataFrame:
        return self.table("session_costs")

    @property
    def responses(self) -> DataFrame:
        return self.table("scorer_responses")

    def sessions_clean(self, columns: list[str] | None = None) -> DataFrame:
        return cleaning.clean_sessions(self.sessions, columns)

    def report_sessions(self) -> DataFrame:
        """Validated sessions with the columns reports read; the reports
        deduplicate them by session_id themselves."""
        return cleaning.valid_sessions(self.sessions, REPORT_SESSION_COLUMNS)

    def conversions_clean(self, columns: list[str] | None = None) -> DataFrame:
        return cleaning.clean_conversions(self.conversions, columns)

    def journeys(self, materialize: bool = False) -> DataFrame:
        """Journey rows; with ``materialize`` they are computed once and
        stored, for jobs that read them more than once (the user join
        is the most expensive step, so recomputing it costs more than
        writing its result)."""
        jf = journeys.journey_frame(
            cleaning.valid_sessions(self.sessions), self.conversions_clean(), hot_source=self.sessions
        )
        if not materialize:
            return jf
        if self._journeys is None:
            self._journeys = stored(jf, "journeys")
        return self._journeys

    def journey_keys(self) -> DataFrame:
        """Conversion, session and time of every journey row."""
        return journeys.journey_keys(self.sessions, self.conversions)

    def scorer_credit(self) -> DataFrame:
        return responses.attribution_from_responses(self.responses)

    def native_scored(self) -> DataFrame:
        return native_scoring.score_journeys(self.journeys(materialize=True))

    def native_credit(self) -> DataFrame:
        return native_scoring.attribution_native(self.journeys(materialize=True))


def _out(spark: SparkSession, label: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else new_run_dir(spark, label)


def _write_quarantine(inp: Inputs, out: str, sessions=True, conversions=True, responses_too=False) -> None:
    q = cleaning.quarantine_rows(
        inp.sessions if sessions else None,
        inp.conversions if conversions else None,
        inp.responses if responses_too else None,
    )
    q.write.mode("overwrite").parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- cleaning

def clean_sessions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated, deduplicated sessions stored as a table; failures quarantined."""
    inp = Inputs(spark, tables_dir, ["session_sources"])
    out = _out(spark, "clean_sessions", output_dir)
    _write_quarantine(inp, out, conversions=False)
    inp.sessions_clean().write.mode("overwrite").parquet(f"{out}/session_sources_clean")
    return spark.read.parquet(f"{out}/session_sources_clean")


def clean_conversions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated, deduplicated conversions stored as a table; failures quarantined."""
    inp = Inputs(spark, tables_dir, ["conversions"])
    out = _out(spark, "clean_conversions", output_dir)
    _write_quarantine(inp, out, sessions=False)
    inp.conversions_clean().write.mode("overwrite").parquet(f"{out}/conversions_clean")
    return spark.read.parquet(f"{out}/conversions_clean")


def clean_session_costs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct cost rows with filled cost and a known-session flag, stored."""
    inp = Inputs(spark, tables_dir, ["session_costs", "session_sources"])
    out = _out(spark, "clean_session_costs", output_dir)
    cleaning.clean_session_costs(inp.costs, inp.sessions).write.mode("overwrite").parquet(
        f"{out}/session_costs_clean"
    )
    return spark.read.parquet(f"{out}/session_costs_clean")


def quarantine_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every failing input row with table, key, reason and raw text, stored."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions", "scorer_responses"])
    out = _out(spark, "quarantine", output_dir)
    _write_quarantine(inp, out, responses_too=True)
    return spark.read.parquet(f"{out}/quarantine")


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions", "session_costs"])
    return cleaning.constraint_violations(inp.raw)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the four input tables as stored (types read from the files)."""
    stored = {
        name: spark.read.parquet(tables.table_path(tables_dir, name))
        for name in ["session_sources", "conversions", "session_costs", "scorer_responses"]
    }
    for name in stored:
        read_table(spark, tables_dir, name)
    return cleaning.table_profile(stored)


def orphan_session_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir, ["session_costs", "session_sources"])
    return cleaning.orphan_session_costs(inp.costs, inp.sessions)


# ---------------------------------------------------------------- journeys

def customer_journeys(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Journey rows stored as a table; invalid timestamps quarantined."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    out = _out(spark, "customer_journeys", output_dir)
    _write_quarantine(inp, out)
    inp.journeys().select(*journeys.JOURNEY_COLUMNS).write.mode("overwrite").parquet(f"{out}/journeys")
    return spark.read.schema(JOURNEY_ROW).parquet(f"{out}/journeys")


def lookback_journeys(
    spark: SparkSession,
    tables_dir: str,
    lookback_days: int = 7,
    as_of: datetime = LOOKBACK_AS_OF,
) -> DataFrame:
    """Journey rows limited to sessions within ``lookback_days`` before ``as_of``."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    return journeys.journey_frame(
        cleaning.valid_sessions(inp.sessions), inp.conversions_clean(), lookback_days, as_of, hot_source=inp.sessions
    ).select(*journeys.JOURNEY_COLUMNS)


def training_set(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """All journey rows written as JSON Lines and read back with the schema."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    out = _out(spark, "training_set", output_dir)
    path = f"{out}/training_set"
    tables.write_json_records(inp.journeys().select(*journeys.JOURNEY_COLUMNS), path)
    return tables.read_json_records(spark, path, JOURNEY_ROW)


def extract_session_conversion_pairs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every same-user session-conversion pair, written as gzipped JSON Lines."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    out = _out(spark, "extract", output_dir)
    pairs = journeys.session_conversion_pairs(inp.sessions, inp.conversions)
    path = f"{out}/pairs"
    tables.write_json_records(pairs, path, compression="gzip")
    return tables.read_json_records(spark, path, pairs.schema)


def join_split_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    return journeys.join_split_date_time(inp.sessions, inp.conversions)


def journey_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.journey_statistics(Inputs(spark, tables_dir).journey_keys())


def journey_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.journey_length_histogram(Inputs(spark, tables_dir).journey_keys())


def journey_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    return journey_stats.journey_funnel(inp.sessions_clean(), inp.conversions_clean(), inp.journeys())


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.preview_rows(Inputs(spark, tables_dir).journeys())


def conversion_flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.conversion_flag_anomalies(Inputs(spark, tables_dir).journeys())


def shared_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.shared_sessions(Inputs(spark, tables_dir).journeys())


def time_to_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.time_to_conversion(Inputs(spark, tables_dir).journeys())


def channel_path_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return journey_stats.channel_path_frequencies(inp.journeys(), inp.conversions_clean())


def channel_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.channel_cooccurrence(Inputs(spark, tables_dir).journeys())


def assisted_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return journey_stats.assisted_conversions(inp.journeys(), inp.conversions_clean())


def conversions_without_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return journey_stats.conversions_without_journey(
        inp.sessions_clean(["session_id", "user_id"]), inp.conversions_clean()
    )


def top_users_by_sessions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return journey_stats.top_users_by_sessions(
        inp.sessions_clean(["session_id", "user_id"]), inp.conversions_clean(["conv_id", "user_id"]), k
    )


def channel_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return journey_stats.channel_traffic(inp.sessions_clean(), inp.costs)


def approx_channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.approx_channel_reach(
        Inputs(spark, tables_dir).sessions_clean(["session_id", "user_id", "channel_name", "event_date"])
    )


def approx_journey_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_stats.approx_journey_length_quantiles(Inputs(spark, tables_dir).journey_keys())


def approx_session_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return journey_stats.approx_session_cost_quantiles(inp.sessions_clean(["session_id", "channel_name"]), inp.costs)


# ---------------------------------------------------------------- credit

def score_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).native_scored().select(
        "conversion_id", "session_id", "initializer", "holder", "closer", "ihc"
    )


def attribution_native(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Native credit stored as the attribution table (overwritten)."""
    out = _out(spark, "attribution_native", output_dir)
    return tables.overwrite_table(
        Inputs(spark, tables_dir).native_credit(),
        f"{out}/attribution_customer_journey",
        ATTRIBUTION_CUSTOMER_JOURNEY,
    )


def attribution_from_responses(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scorer credit from the archive stored as the attribution table; the
    archive itself is only read."""
    out = _out(spark, "attribution_scorer", output_dir)
    return tables.overwrite_table(
        Inputs(spark, tables_dir).scorer_credit(),
        f"{out}/attribution_customer_journey",
        ATTRIBUTION_CUSTOMER_JOURNEY,
    )


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.parse_responses(Inputs(spark, tables_dir).responses)


def flatten_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.flatten_responses(Inputs(spark, tables_dir).responses)


def normalize_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.normalize_scores(Inputs(spark, tables_dir).responses)


def scoring_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.scoring_audit(Inputs(spark, tables_dir).responses)


def resume_unscored_journeys(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Journeys still lacking accepted scores, stored as the resend list."""
    inp = Inputs(spark, tables_dir)
    out = _out(spark, "resume", output_dir)
    todo = responses.resume_unscored_journeys(inp.journeys(), inp.responses)
    todo.write.mode("overwrite").parquet(f"{out}/resend")
    return spark.read.parquet(f"{out}/resend")


def merge_attribution(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Native attribution table upserted with scorer credit by conversion.

    The native table is stored first; the merge writes a new version of it
    (never reading and overwriting the same files at once).
    """
    inp = Inputs(spark, tables_dir)
    out = _out(spark, "merge_attribution", output_dir)
    native = tables.overwrite_table(
        inp.native_credit(), f"{out}/attribution_customer_journey/v1", ATTRIBUTION_CUSTOMER_JOURNEY
    )
    merged = responses.merge_attribution(native, inp.scorer_credit())
    merged.write.mode("overwrite").parquet(f"{out}/attribution_customer_journey/v2")
    return spark.read.parquet(f"{out}/attribution_customer_journey/v2")


def journey_credit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return checks.journey_credit_check(inp.native_scored(), inp.scorer_credit())


def scorer_vs_native(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    sessions = inp.sessions_clean(["session_id", "channel_name"])
    return checks.scorer_vs_native(inp.journeys(materialize=True), inp.native_credit(), inp.scorer_credit(), sessions)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return checks.revenue_reconciliation(
        inp.conversions_clean(), inp.journeys(), inp.native_credit(), inp.scorer_credit()
    )


def fit_native_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return checks.fit_native_weights(inp.native_scored(), inp.scorer_credit())


# ---------------------------------------------------------------- reports

# Session columns the reports read; the scan prunes the others.
REPORT_SESSION_COLUMNS = ["session_id", "channel_name", "event_date"]


def _report_inputs(inp: Inputs):
    return inp.report_sessions(), inp.costs, inp.scorer_credit(), inp.conversions


def channel_daily_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return reporting.channel_daily_cost(inp.report_sessions(), inp.costs)


def channel_daily_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return reporting.channel_daily_credit(inp.report_sessions(), inp.scorer_credit())


def channel_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return reporting.channel_daily_revenue(
        inp.report_sessions(), inp.scorer_credit(), inp.conversions
    )


def channel_reporting(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily channel report from scorer credit, stored (overwritten)."""
    out = _out(spark, "channel_reporting", output_dir)
    report = reporting.channel_reporting(*_report_inputs(Inputs(spark, tables_dir)))
    return tables.overwrite_table(report, f"{out}/channel_reporting", CHANNEL_REPORTING)


def channel_kpis(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report with CPO and ROAS, exported as one sorted CSV file.

    The rounded report is stored first; the ratios, the export and the
    returned rows all come from the stored table, so the sums run once.
    """
    out = _out(spark, "channel_kpis", output_dir)
    report = reporting.channel_reporting(*_report_inputs(Inputs(spark, tables_dir)))
    stored = tables.overwrite_table(report, f"{out}/channel_reporting", CHANNEL_REPORTING)
    kpis = reporting.with_kpis(stored)
    export_kpi_csv(kpis, f"{out}/export")
    return kpis


def channel_report_native(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The KPI report with native credit; the report table is overwritten."""
    inp = Inputs(spark, tables_dir)
    out = _out(spark, "channel_report_native", output_dir)
    report = reporting.journey_reporting(inp.report_sessions(), inp.costs, inp.native_scored())
    stored = tables.overwrite_table(report, f"{out}/channel_reporting", CHANNEL_REPORTING)
    return reporting.with_kpis(stored)


def catch_up_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, from_day: str = "2026-06-01", to_day: str = "2026-06-14"
) -> DataFrame:
    """The native KPI report of each day in a range, as that day's run would have given it.

    Reports go to the history table, one partition per run day; a rerun replaces
    the days of its range and leaves all others. Returns the days of the range.
    """
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions", "session_costs"])
    path = f"{_out(spark, 'report_history', output_dir)}/report_history"
    facts = reporting.journey_facts(inp.report_sessions(), inp.costs, inp.native_scored())
    reports = reporting.report_history(facts, from_day, to_day)
    writer = reports.repartition("run_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_day").parquet(path)
    history = spark.read.schema(reports.schema).parquet(path).select(reports.columns)
    return history.where(F.col("run_day").between(from_day, to_day))


def channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.channel_totals(*_report_inputs(Inputs(spark, tables_dir)))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.daily_totals(*_report_inputs(Inputs(spark, tables_dir)))


def channel_weekly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.channel_weekly_kpis(*_report_inputs(Inputs(spark, tables_dir)))


def report_by_conversion_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.report_by_conversion_date(*_report_inputs(Inputs(spark, tables_dir)))


def top_channels_daily(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    kpis = reporting.channel_kpis(*_report_inputs(Inputs(spark, tables_dir)))
    return reporting.top_channels_daily(kpis, k)


def channel_phase_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return reporting.channel_phase_credit(
        inp.report_sessions(), responses.normalize_scores(inp.responses)
    )


# ---------------------------------------------------------------- batches

def assign_batches(spark: SparkSession, tables_dir: str, max_journeys: int = 100, max_sessions: int = 3000) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return batching.assign_batches(inp.journeys(materialize=True), inp.sessions_clean(), max_journeys, max_sessions)


def greedy_reference_batches(spark: SparkSession, tables_dir: str, max_journeys: int = 100, max_sessions: int = 3000) -> DataFrame:
    return greedy_batches.greedy_reference_batches(Inputs(spark, tables_dir).journey_keys(), max_journeys, max_sessions)


def batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batching.batch_sizes(greedy_reference_batches(spark, tables_dir))


def encode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    jf = Inputs(spark, tables_dir).journeys(materialize=True)
    return batching.encode_requests(greedy_batches.greedy_reference_batches(jf), jf)


# ---------------------------------------------------------------- models, cohorts and published tables


def join_sessions_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid named sessions joined one-to-one to their distinct cost row;
    null cost counts as 0. Sessions without a cost row and cost rows without
    a session drop out."""
    inp = Inputs(spark, tables_dir, ["session_sources", "session_costs"])
    return reporting.session_cost_rows(
        reporting.reported_sessions(inp.report_sessions()), inp.costs
    )


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, orders and revenue under first touch, last touch, linear
    and the built-in rule."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    return model_comparison.attribution_model_comparison(
        inp.journeys(materialize=True), inp.conversions_clean(["conv_id", "revenue"])
    )


def channel_conversion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and whole days before the conversion: journey rows,
    conversions and native credit."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    return model_comparison.channel_conversion_lag(inp.journeys(materialize=True))


def markov_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per channel, by how many orders would be lost without it."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions"])
    sessions = inp.sessions_clean(["session_id", "user_id", "channel_name"])
    return markov.markov_attribution(sessions, inp.conversions_clean())


def acquisition_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquiring channel and week, what the visitors won then cost and bring in the weeks that follow."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions", "session_costs"])
    sessions = inp.sessions_clean(["session_id", "user_id", "channel_name", "event_date"])
    return cohorts.acquisition_payback(sessions, inp.conversions_clean(), inp.costs)


def forecast_channel_returns(spark: SparkSession, tables_dir: str, run_day: str = "2026-06-14", horizon: int = 14) -> DataFrame:
    """Per channel and day, credit so far and what it will be ``horizon`` days after the sessions."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions", "session_costs"])
    sessions = inp.report_sessions().where(F.col("event_date") <= run_day)
    scored = inp.native_scored().where(F.col("conv_date") <= run_day)
    return cohorts.channel_forecast(sessions, inp.costs, scored, run_day, horizon)


def train_attribution_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn the external scorer's credit from the journeys it has scored; the model is saved.

    Returns how well it does per measure on journeys kept back, beside the built-in rule.
    """
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions", "scorer_responses"])
    features = stored(credit_model.journey_features(inp.journeys(materialize=True)), "journey-features")
    credit = stored(responses.normalize_scores(inp.responses), "scorer-credit")
    models = credit_model.fit_credit_model(features, credit)
    credit_model.save_model(models, f"{_out(spark, 'attribution_model', output_dir)}/model")
    return credit_model.judge_model(models, features, credit)


def publish_credit(spark: SparkSession, tables_dir: str, root: str, credit: DataFrame) -> publishing.Version:
    """Publish a credit table and the channel report made from it as one version below ``root``."""
    inp = Inputs(spark, tables_dir, ["session_sources", "conversions", "session_costs"])
    credit = stored(credit.select("conv_id", "session_id", "ihc"), "credit")
    report = reporting.channel_reporting(inp.report_sessions(), inp.costs, credit, inp.conversions)
    return publishing.publish(spark, root, {"attribution_customer_journey": credit, "channel_reporting": report})


def published_credit(spark: SparkSession, root: str) -> DataFrame:
    """(version, table_name, n_rows, ihc, is_current) of all published credit tables and reports."""
    now, parts = publishing.current(spark, root), []
    for version in publishing.published(spark, root).values():
        for table in ("attribution_customer_journey", "channel_reporting"):
            sums = publishing.read_version(spark, version, table).agg(
                F.count("*").alias("n_rows"), F.coalesce(stable_sum("ihc").cast("double"), F.lit(0.0)).alias("ihc")
            )
            parts.append(sums.select(F.lit(version.number).alias("version"), F.lit(table).alias("table_name"), "*", F.lit(version == now).alias("is_current")))
    return reduce(DataFrame.union, parts)


def erase_visitors(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, user_ids: DataFrame | None = None, inactive_since: str = "2026-05-25"
) -> DataFrame:
    """Write all tables without some visitors; returns the size of each input table before and after.

    Without ``user_ids``, those go who have no session or order since ``inactive_since``.
    The credit table is written too, from the archived answers.
    """
    inp = Inputs(spark, tables_dir, list(tables.INPUT_TABLES))
    if user_ids is None:
        user_ids = stored(erasure.inactive_visitors(inp.sessions, inp.conversions, inactive_since), "inactive-visitors")
    out = _out(spark, "erased", output_dir)
    left = erasure.erase_visitors(inp.raw | {"attribution_customer_journey": inp.scorer_credit()}, user_ids)
    for name, df in left.items():
        df.write.mode("overwrite").parquet(tables.table_path(out, name))
    after = {name: read_table(spark, out, name) for name in inp.raw}
    return erasure.table_sizes(inp.raw, "n_before").join(erasure.table_sizes(after, "n_after"), "table_name")
