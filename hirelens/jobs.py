"""Runnable jobs: one function per report, taking ``(spark, location)``.

``location`` is the folder holding the hiring tables as ``<table>.parquet``.
Each job loads the tables it needs with their declared schemas and returns
the report as a lazy DataFrame. Jobs that persist data write below
``output`` when given, otherwise below the session's shared checkpoint
folder (``spark.checkpoint.dir``), in a subfolder named after the job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import cleaning, enrich
from hirelens.plans import (
    applications,
    approx,
    calibration,
    changes,
    dashboard,
    erasure,
    evaluation,
    funnel,
    kpis,
    lifecycle,
    marts,
    measures,
    model,
    profiling,
    quality,
    recruiters,
    refresh,
    roi,
    time_to_fill,
    track_record,
)
from hirelens.schemas import DEFAULT_AS_OF
from hirelens.session import checkpoint_dir
from hirelens.sources import ingest
from hirelens.sources.sinks import read_dataset, stored, write_dataset
from hirelens.sources.tables import CLEANED, load_tables
from hirelens.streaming import alerts, candidate_feed, feeds, stage_feed, weekly_roi

RAW_TABLES = ["hiring_firms", "vacancies", "candidates", "stage_events", "channel_costs",
              "candidate_updates", "placement_scores"]


def _out(spark: SparkSession, job: str, output: str | None, location: str = "") -> str:
    """``output`` if given, else a folder for this job and input below the shared checkpoint folder.

    The folder is fixed for a given job and input, so a rerun of a streaming
    job resumes from its checkpoint instead of starting over.
    """
    if output:
        return output.rstrip("/")
    tag = hashlib.sha1(location.encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/hirelens/{job}/{tag}"


def _t(spark, location):
    return load_tables(spark, location)


def _cleaned(spark, location):
    t = _t(spark, location)
    return t.with_table("candidates", cleaning.clean_candidates(t.candidates))


# Profiling and cleaning

def missing_profile(spark: SparkSession, location: str) -> DataFrame:
    return profiling.missing_profile(_t(spark, location).candidates)


def channel_value_counts(spark: SparkSession, location: str) -> DataFrame:
    return profiling.value_counts(_t(spark, location).candidates, "source_channel")


def channel_spellings(spark: SparkSession, location: str) -> DataFrame:
    return profiling.channel_spellings(_t(spark, location).candidates)


def impute_experience_median(spark: SparkSession, location: str) -> DataFrame:
    return profiling.impute_experience_median(_t(spark, location).candidates)


def impute_salary_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return profiling.impute_salary_by_channel(_t(spark, location).candidates)


def dedupe_candidates(spark: SparkSession, location: str) -> DataFrame:
    return cleaning.dedupe_candidates(_t(spark, location).candidates)


def date_range(spark: SparkSession, location: str) -> DataFrame:
    return profiling.date_range(_t(spark, location).candidates)


def cleaning_audit(spark: SparkSession, location: str) -> DataFrame:
    return profiling.cleaning_audit(_t(spark, location).candidates)


def clean_candidates(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Clean the candidates, persist the six-column cleaned table and its audit, return the cleaned rows.

    The cleaning runs once: its result, flags included, is written first and
    the six-column table, the audit and the returned rows are read from it.
    With the folder of the raw tables as ``output``, reports find the cleaned
    table there and use it from then on.
    """
    base = _out(spark, "clean_candidates", output, location)
    raw = _t(spark, location).candidates
    write_dataset(cleaning.clean_candidates(raw), f"{base}/candidates_clean_flagged")
    cleaned = read_dataset(spark, f"{base}/candidates_clean_flagged")
    write_dataset(cleaned.select(*raw.columns), f"{base}/{CLEANED}.parquet")
    write_dataset(profiling.cleaning_audit(raw, cleaned), f"{base}/cleaning_audit")
    return cleaned


def resolve_candidates(spark: SparkSession, location: str) -> DataFrame:
    """The cleaned table stored in ``location`` if there is one, else canonical channels without double entries."""
    return _t(spark, location).resolved().candidates


def duplicate_candidate_groups(spark: SparkSession, location: str) -> DataFrame:
    return profiling.duplicate_candidate_groups(_t(spark, location))


def duplicate_candidate_pairs(spark: SparkSession, location: str) -> DataFrame:
    return profiling.duplicate_candidate_pairs(_t(spark, location))


# Ingest and audits

def table_counts(spark: SparkSession, location: str) -> DataFrame:
    return quality.table_counts(_t(spark, location), RAW_TABLES)


def constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    return quality.constraint_audit(_t(spark, location))


def ingest_hiring_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return ingest.ingest_hiring_tables(spark, location, _out(spark, "ingest_hiring_tables", output, location))


def candidate_upsert(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Merge the change feed into the candidates and write the merged table; return it as stored."""
    t = _t(spark, location)
    path = f"{_out(spark, 'candidate_upsert', output, location)}/candidates"
    write_dataset(changes.apply_changes(t.candidates, t.candidate_updates), path)
    return read_dataset(spark, path)


def candidate_erasure(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return erasure.erase_deleted_candidates(_t(spark, location), _out(spark, "candidate_erasure", output, location))


def candidate_history(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write every version of each candidate record with its period of validity; return the table as stored."""
    t = _t(spark, location)
    path = f"{_out(spark, 'candidate_history', output, location)}/candidate_history"
    write_dataset(changes.candidate_history(t.candidates, t.candidate_updates), path)
    return read_dataset(spark, path)


# Enrichment

def enrich_stage_events(spark: SparkSession, location: str) -> DataFrame:
    return enrich.enrich_stage_events(_t(spark, location))


def reconciled_stage_events(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the stage events under the candidate records that cleaning keeps; return the table as stored."""
    path = f"{_out(spark, 'reconciled_stage_events', output, location)}/stage_events"
    write_dataset(enrich.reconciled_stage_events(_t(spark, location)), path)
    return read_dataset(spark, path)


def first_assignment(spark: SparkSession, location: str) -> DataFrame:
    return enrich.first_assignment(_t(spark, location))


def open_roles_per_candidate(spark: SparkSession, location: str) -> DataFrame:
    return enrich.open_roles_per_candidate(_t(spark, location))


# Funnel

def funnel_overview(spark: SparkSession, location: str) -> DataFrame:
    return funnel.funnel_overview(_t(spark, location))


def step_conversion(spark: SparkSession, location: str) -> DataFrame:
    return funnel.step_conversion(_t(spark, location))


def funnel_table(spark: SparkSession, location: str) -> DataFrame:
    return funnel.funnel_table(_t(spark, location))


def channel_placement_rate(spark: SparkSession, location: str) -> DataFrame:
    return funnel.channel_placement_rate(_t(spark, location))


def channel_stage_rates(spark: SparkSession, location: str) -> DataFrame:
    return funnel.channel_stage_rates(_t(spark, location))


def channel_stage_counts(spark: SparkSession, location: str) -> DataFrame:
    return funnel.channel_stage_counts(_cleaned(spark, location))


def role_title_funnel(spark: SparkSession, location: str) -> DataFrame:
    return funnel.role_title_funnel(_t(spark, location))


def detect_stages(spark: SparkSession, location: str) -> DataFrame:
    return funnel.detect_stages(_t(spark, location))


def headline_kpis(spark: SparkSession, location: str) -> DataFrame:
    return kpis.headline_kpis(_t(spark, location))


def candidate_journey(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.candidate_journey(_t(spark, location))


def stage_transition_times(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.stage_transition_times(_t(spark, location))


def recruiter_stage_durations(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.recruiter_stage_durations(_t(spark, location))


def cohort_conversion(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.cohort_conversion(_t(spark, location))


def funnel_rollup(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.funnel_rollup(_t(spark, location))


def late_event_profile(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.late_event_profile(_t(spark, location))


def approx_distinct_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_by_channel(_t(spark, location))


def approx_salary_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_salary_quantiles(_t(spark, location))


def hires_forecast(spark: SparkSession, location: str) -> DataFrame:
    return applications.hires_forecast(_t(spark, location))


def daily_stage_backlog(spark: SparkSession, location: str) -> DataFrame:
    return applications.daily_stage_backlog(_t(spark, location))


def stalled_applications(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return applications.stalled_applications(_t(spark, location), as_of)


def vacancy_shortlist(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    return applications.vacancy_shortlist(_t(spark, location), top)


# Time to fill

def role_time_to_fill(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.role_time_to_fill(_t(spark, location))


def time_to_fill_by_title(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.time_to_fill_by_title(_t(spark, location))


def time_to_fill_by_industry(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.time_to_fill_by_industry(_t(spark, location))


def time_to_fill_monthly(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.time_to_fill_monthly(_t(spark, location))


def open_roles_aging(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.open_roles_aging(_t(spark, location))


def time_to_fill_distribution(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.time_to_fill_distribution(_t(spark, location))


def time_to_fill_industry_median(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.time_to_fill_industry_median(_t(spark, location))


def approx_time_to_fill_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.approx_time_to_fill_percentiles(_t(spark, location))


def time_to_fill_survival(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return time_to_fill.time_to_fill_survival(_t(spark, location), as_of)


def vacancy_status(spark: SparkSession, location: str) -> DataFrame:
    return time_to_fill.vacancy_status(_t(spark, location))


# Sourcing cost

def channel_roi(spark: SparkSession, location: str) -> DataFrame:
    return roi.channel_roi(_t(spark, location))


def channel_roi_rank(spark: SparkSession, location: str) -> DataFrame:
    return roi.channel_roi_rank(_t(spark, location))


def channel_roi_by_industry(spark: SparkSession, location: str) -> DataFrame:
    return roi.channel_roi_by_industry(_t(spark, location))


def channel_roi_scenario(spark: SparkSession, location: str, overrides: dict | None = None,
                         fallback: int = 30) -> DataFrame:
    return roi.channel_roi_scenario(_t(spark, location).resolved(), overrides, fallback)


def channel_roi_monthly(spark: SparkSession, location: str) -> DataFrame:
    return roi.channel_roi_monthly(_t(spark, location))


# Recruiters

def recruiter_scorecard(spark: SparkSession, location: str) -> DataFrame:
    return recruiters.recruiter_scorecard(_t(spark, location))


def recruiter_leaderboard(spark: SparkSession, location: str) -> DataFrame:
    return recruiters.recruiter_leaderboard(_t(spark, location))


def recruiter_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return recruiters.recruiter_by_channel(_t(spark, location))


def recruiter_monthly(spark: SparkSession, location: str) -> DataFrame:
    return recruiters.recruiter_monthly(_t(spark, location))


def recruiter_by_industry(spark: SparkSession, location: str) -> DataFrame:
    return recruiters.recruiter_by_industry(_t(spark, location))


def recruiter_workload_monthly(spark: SparkSession, location: str) -> DataFrame:
    return recruiters.recruiter_workload_monthly(_t(spark, location))


def recruiter_mix_adjusted(spark: SparkSession, location: str) -> DataFrame:
    return recruiters.recruiter_mix_adjusted(_t(spark, location))


# BI tables and measures

def mart_candidates(spark: SparkSession, location: str) -> DataFrame:
    return marts.mart_candidates(_t(spark, location))


def mart_stage_events(spark: SparkSession, location: str) -> DataFrame:
    return marts.mart_stage_events(_t(spark, location))


def mart_channel_roi(spark: SparkSession, location: str) -> DataFrame:
    return marts.mart_channel_roi(_t(spark, location))


def mart_funnel(spark: SparkSession, location: str) -> DataFrame:
    return marts.mart_funnel(_t(spark, location))


def mart_recruiters(spark: SparkSession, location: str) -> DataFrame:
    return marts.mart_recruiters(_t(spark, location))


def mart_monthly(spark: SparkSession, location: str) -> DataFrame:
    return marts.mart_monthly(_t(spark, location))


def export_bi_marts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return dashboard.export_marts(_t(spark, location), _out(spark, "export_bi_marts", output, location))


def dashboard_datasets(spark: SparkSession, location: str, output: str | None = None,
                       overrides: dict | None = None, fallback: int = 30) -> DataFrame:
    return dashboard.refresh_dashboard(_t(spark, location), _out(spark, "dashboard_datasets", output, location),
                                       overrides, fallback)


def weekly_hiring_refresh(spark: SparkSession, location: str, output: str | None = None,
                          overrides: dict | None = None) -> DataFrame:
    return refresh.weekly_hiring_refresh(spark, location, _out(spark, "weekly_hiring_refresh", output, location), overrides)


def stage_measures(spark: SparkSession, location: str) -> DataFrame:
    return measures.stage_measures(_t(spark, location))


def stage_measures_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return measures.stage_measures(_t(spark, location), by="channel")


def stage_measures_by_recruiter(spark: SparkSession, location: str) -> DataFrame:
    return measures.stage_measures(_t(spark, location), by="recruiter")


def cost_measures_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return measures.cost_measures_by_channel(_t(spark, location))


def summary_measures(spark: SparkSession, location: str) -> DataFrame:
    return measures.summary_measures(_t(spark, location))


# Placement model and score evaluation

def placement_features(spark: SparkSession, location: str) -> DataFrame:
    return model.placement_features(_t(spark, location))


def features_known_at_sourcing(spark: SparkSession, location: str) -> DataFrame:
    return track_record.features_known_at_sourcing(_t(spark, location))


def _features(spark, location, also=()):
    """Modelling rows computed once and stored, as a model reads them several times."""
    return stored(model.placement_features(_t(spark, location), also), "placement_features")


def encode_features(spark: SparkSession, location: str) -> DataFrame:
    return model.encoded_columns(_features(spark, location))


def stratified_split(spark: SparkSession, location: str) -> DataFrame:
    return model.stratified_split(_features(spark, location))


def placement_odds_ratios(spark: SparkSession, location: str) -> DataFrame:
    return model.placement_odds_ratios(_features(spark, location))


def score_candidates(spark: SparkSession, location: str) -> DataFrame:
    return model.score_candidates(_features(spark, location))


def placement_model_backtest(spark: SparkSession, location: str, cutoff: str = "2025-01-01") -> DataFrame:
    return model.placement_model_backtest(_features(spark, location, ("date_sourced",)), cutoff)


def placement_model_training(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return model.placement_model_training(_features(spark, location), _out(spark, "placement_model_training", output, location))


def pr_curve(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.pr_curve(_t(spark, location))


def best_f1_threshold(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.best_f1_threshold(_t(spark, location))


def roc_curve(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.roc_curve(_t(spark, location))


def roc_auc(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.roc_auc(_t(spark, location))


def average_precision(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.average_precision(_t(spark, location))


def calibrated_scores(spark: SparkSession, location: str) -> DataFrame:
    return calibration.calibrated_scores(_t(spark, location))


def confusion_matrix(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.confusion_matrix(_t(spark, location))


def classification_report(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.classification_report(_t(spark, location))


# Streaming

def stage_event_stream_load(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stream the stage-event files of ``location`` into an append-only table of distinct events."""
    events = feeds.stage_event_stream(spark, *feeds.table_files(spark, location, "stage_events"))
    return stage_feed.stage_event_stream_load(spark, events, _out(spark, "stage_event_stream_load", output, location))


def weekly_funnel_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stream the stage-event files of ``location`` into weekly stage counts."""
    events = feeds.stage_event_stream(spark, *feeds.table_files(spark, location, "stage_events"))
    return stage_feed.weekly_funnel_stream(spark, events, _out(spark, "weekly_funnel_stream", output, location))


def channel_roi_weekly_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stream the stage-event files of ``location`` into weekly cost per hire by channel."""
    t = _t(spark, location)
    events = feeds.stage_event_stream(spark, *feeds.table_files(spark, location, "stage_events"))
    return weekly_roi.channel_roi_weekly_stream(spark, events, t.candidates, t.channel_costs,
                                                _out(spark, "channel_roi_weekly_stream", output, location))


def slow_role_alerts(spark: SparkSession, location: str, output: str | None = None, days: int = 60) -> DataFrame:
    """Stream the stage-event files of ``location`` and raise slow-vacancy alerts."""
    events = feeds.stage_event_stream(spark, *feeds.table_files(spark, location, "stage_events"))
    return alerts.slow_role_alerts(spark, events, _t(spark, location).vacancies,
                                   _out(spark, f"slow_role_alerts/days={days}", output, location), days)


def candidate_upsert_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stream the candidate change files of ``location`` onto the candidate table."""
    changes = feeds.candidate_update_stream(spark, *feeds.table_files(spark, location, "candidate_updates"))
    return candidate_feed.candidate_upsert_stream(spark, _t(spark, location).candidates, changes,
                                                  _out(spark, "candidate_upsert_stream", output, location))
