"""Declared schemas and domain constants of the hiring tables.

Schemas are declared, never inferred, so a report's columns and types do not
depend on the data that happens to be read.
"""

from pyspark.sql import types as T

# The five funnel stages in order, then the exit stage.
FUNNEL_STAGES = ["Sourced", "Screened", "Interviewed", "Offered", "Placed"]
ALL_STAGES = FUNNEL_STAGES + ["Rejected"]

# Canonical spelling of the priced sourcing channels, keyed by lower case.
CANONICAL_CHANNELS = {
    "linkedin": "LinkedIn",
    "referral": "Referral",
    "job board": "Job Board",
    "agency database": "Agency Database",
    "cold outreach": "Cold Outreach",
}

# Default cost of sourcing one candidate, in pounds, per channel.
DEFAULT_CHANNEL_COSTS = {
    "LinkedIn": 45,
    "Referral": 10,
    "Job Board": 60,
    "Agency Database": 15,
    "Cold Outreach": 25,
}

# Cost the dashboard charges for a channel with no cost of its own.
DEFAULT_FALLBACK_COST = 30

# Date of the data export; open vacancies are aged to this day by default.
DEFAULT_AS_OF = "2025-06-30"

HIRING_FIRMS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("industry", T.StringType()),
])

VACANCIES = T.StructType([
    T.StructField("role_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("role_title", T.StringType()),
    T.StructField("salary_band_min", T.LongType()),
    T.StructField("salary_band_max", T.LongType()),
    T.StructField("date_opened", T.DateType()),
    T.StructField("date_closed", T.DateType()),
])

CANDIDATE_COLUMNS = [
    "candidate_id", "source_channel", "role_applied",
    "years_experience", "expected_salary", "date_sourced",
]

CANDIDATES = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("source_channel", T.StringType()),
    T.StructField("role_applied", T.StringType()),
    T.StructField("years_experience", T.LongType()),
    T.StructField("expected_salary", T.LongType()),
    T.StructField("date_sourced", T.DateType()),
])

# As stored by the cleaning: medians may lie between whole numbers.
CLEANED_CANDIDATES = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name in ("years_experience", "expected_salary") else f.dataType) for f in CANDIDATES])

STAGE_EVENTS = T.StructType([
    T.StructField("stage_id", T.LongType()),
    T.StructField("candidate_id", T.LongType()),
    T.StructField("role_id", T.LongType()),
    T.StructField("recruiter", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("stage_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

EVENT_COLUMNS = ["stage_id", "candidate_id", "role_id", "recruiter", "stage", "stage_date"]

CHANNEL_COSTS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("cost_per_sourced", T.LongType()),
])

CANDIDATE_UPDATES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("candidate_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("source_channel", T.StringType()),
    T.StructField("role_applied", T.StringType()),
    T.StructField("years_experience", T.LongType()),
    T.StructField("expected_salary", T.LongType()),
    T.StructField("date_sourced", T.DateType()),
])

PLACEMENT_SCORES = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "hiring_firms": HIRING_FIRMS,
    "vacancies": VACANCIES,
    "candidates": CANDIDATES,
    "candidates_clean": CLEANED_CANDIDATES,
    "stage_events": STAGE_EVENTS,
    "channel_costs": CHANNEL_COSTS,
    "candidate_updates": CANDIDATE_UPDATES,
    "placement_scores": PLACEMENT_SCORES,
}

# Columns the source schema declares NOT NULL, per table.
NOT_NULL_COLUMNS = {
    "hiring_firms": ["client_name", "industry"],
    "vacancies": ["client_id", "role_title", "salary_band_min", "salary_band_max", "date_opened"],
    "candidates": ["source_channel", "date_sourced"],
    "stage_events": ["candidate_id", "role_id", "recruiter", "stage", "stage_date"],
}

PRIMARY_KEYS = {
    "hiring_firms": "client_id",
    "vacancies": "role_id",
    "candidates": "candidate_id",
    "stage_events": "stage_id",
}
