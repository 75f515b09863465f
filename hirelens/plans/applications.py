"""Applications: a candidate's way through the funnel on one vacancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import stage_order
from hirelens.operators.events import distinct_events, known_stage_events
from hirelens.operators.ranking import running_totals
from hirelens.schemas import ALL_STAGES, DEFAULT_AS_OF, FUNNEL_STAGES
from hirelens.sources.sinks import stored
from hirelens.sources.tables import HiringTables


def application_outcomes(events: DataFrame) -> DataFrame:
    """One row per (candidate, vacancy) with a funnel event.

    ``furthest`` is the position of the furthest funnel stage reached, from 1;
    ``decided`` tells whether the application ended in a placement or rejection.
    """
    funnel = F.when(F.col("stage") != "Rejected", stage_order("stage"))
    return (known_stage_events(distinct_events(events)).groupBy("candidate_id", "role_id")
            .agg(F.max(funnel).alias("furthest"), F.max(F.col("stage").isin("Placed", "Rejected")).alias("decided"))
            .where("furthest IS NOT NULL"))


def hires_forecast(t: HiringTables) -> DataFrame:
    """Hires still to be expected on each open vacancy from its applications in process.

    An application in process counts as much as the share of past applications
    that were placed after reaching the same stage. Applications are counted
    per vacancy and stage first; the shares and the forecast both come from
    these counts.
    """
    stages = range(1, len(FUNNEL_STAGES))
    placed = len(FUNNEL_STAGES)
    per_role = application_outcomes(t.stage_events).groupBy("role_id").agg(
        *[F.count_if(~F.col("decided") & (F.col("furthest") == s)).alias(f"waiting_{s}") for s in stages],
        *[F.count_if(F.col("decided") & (F.col("furthest") >= s)).alias(f"decided_{s}") for s in range(1, placed + 1)])
    hired = F.sum(f"decided_{placed}")
    rates = per_role.agg(*[F.coalesce(F.try_divide(hired, F.sum(f"decided_{s}")), F.lit(0.0)).alias(f"rate_{s}") for s in stages])
    open_roles = t.vacancies.where("date_closed IS NULL").select("role_id")
    waiting = open_roles.join(per_role, "role_id", "left").fillna(0).crossJoin(rates)
    return waiting.select("role_id", sum(F.col(f"waiting_{s}") for s in stages).alias("n_in_process"),
                          sum(F.col(f"waiting_{s}") * F.col(f"rate_{s}") for s in stages).alias("expected_hires"))


def stalled_applications(t: HiringTables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Applications in process that have waited in their stage longer than is usual there.

    An application enters a stage on its first event there. The usual wait is
    the mean number of days from entering the stage to the first event of a
    later stage or a rejection, over all applications that got that far. The
    recruiter to ask is that of the event by which the application entered.
    """
    entered = F.struct("stage_date", "stage_id", "recruiter")
    apps = (known_stage_events(distinct_events(t.stage_events)).groupBy("candidate_id", "role_id")
            .agg(*[F.min(F.when(F.col("stage") == s, entered)).alias(s) for s in ALL_STAGES]))
    waits = []
    for i, stage in enumerate(FUNNEL_STAGES[:-1]):
        left = F.least(*[F.col(f"{later}.stage_date") for later in ALL_STAGES[i + 1:]])
        waits.append(F.avg(F.datediff(left, f"{stage}.stage_date")).alias(f"{stage}_days"))
    current = [F.when(F.col(s).isNotNull(), F.struct(F.lit(s).alias("stage"), F.col(s).alias("entry"), F.col(f"{s}_days").alias("avg_days")))
               for s in reversed(FUNNEL_STAGES[:-1])]
    waiting = F.datediff(F.lit(as_of).cast("date"), "now.entry.stage_date").cast("long")
    return (apps.where("Placed IS NULL AND Rejected IS NULL").crossJoin(apps.agg(*waits))
            .withColumn("now", F.coalesce(*current)).withColumn("days_waiting", waiting)
            .where(F.col("days_waiting") > F.col("now.avg_days"))
            .select("candidate_id", "role_id", "now.entry.recruiter", "now.stage", F.col("now.entry.stage_date").alias("waiting_since"),
                    "days_waiting", "now.avg_days"))


def daily_stage_backlog(t: HiringTables) -> DataFrame:
    """Applications standing in each stage before a placement at the end of every day, and those that came and went.

    An application stands in the stage of its latest event; of several on one
    day the last in funnel order decides. Only its moves are counted per day,
    so the running total goes over calendar days and not over applications.
    """
    events = known_stage_events(distinct_events(t.stage_events))
    days = events.groupBy("candidate_id", "role_id", F.col("stage_date").alias("day")).agg(F.max(stage_order("stage")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("candidate_id", "role_id").orderBy("day"))
    moves = days.withColumn("before", before).where("before IS NULL OR before <> now").select("day", F.explode(F.array(
        F.struct(F.col("now").alias("position"), F.lit(1).alias("entered"), F.lit(0).alias("gone")),
        F.struct(F.col("before").alias("position"), F.lit(0).alias("entered"), F.lit(1).alias("gone")))).alias("m"))
    per_day = moves.groupBy("day", "m.position").agg(F.sum("m.entered").alias("n_entered"), F.sum("m.gone").alias("n_left"))
    stages = F.posexplode(F.lit(FUNNEL_STAGES[:-1])).alias("at", "stage")
    calendar = (events.agg(F.min("stage_date").alias("first"), F.max("stage_date").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")).select("day", stages)
                .select("day", "stage", (F.col("at") + 1).alias("position")))
    counts = calendar.join(per_day, ["day", "position"], "left").fillna(0, ["n_entered", "n_left"])
    waiting = F.sum(F.col("n_entered") - F.col("n_left")).over(Window.partitionBy("stage").orderBy("day"))
    return counts.select("day", "stage", waiting.alias("n_waiting"), "n_entered", "n_left")


def vacancy_shortlist(t: HiringTables, top: int = 10) -> DataFrame:
    """The ``top`` best earlier candidates for each open vacancy who were interviewed for the same title but turned down.

    Candidates who were placed anywhere, or who already have an event on the
    vacancy, are left out. Candidates are ranked once per title and not once per
    vacancy: a vacancy takes the first places of its title, and each place it
    must skip moves its later picks down by one. So the work grows with the
    applications, not with vacancies times candidates.
    """
    events = distinct_events(t.stage_events)
    met = F.col("stage").isin("Interviewed", "Offered")
    apps = stored(events.groupBy("candidate_id", "role_id").agg(
        *[F.max(F.coalesce(F.col("stage") == s, F.lit(False))).alias(s) for s in ("Placed", "Rejected", "Offered")],
        F.max(F.when(met, F.col("stage_date"))).alias("last_date")), "applications")
    titles = t.vacancies.select("role_id", "role_title")
    filled = apps.where("Placed").select("role_id").distinct()
    open_roles = t.vacancies.where("date_closed IS NULL").select("role_id", "role_title").join(filled, "role_id", "left_anti")

    near = (apps.where("Rejected AND last_date IS NOT NULL").join(titles, "role_id").groupBy("role_title", "candidate_id")
            .agg(F.max("Offered").alias("offered"), F.max("last_date").alias("last_date"))
            .join(t.candidates.select("candidate_id"), "candidate_id", "left_semi")
            .join(apps.where("Placed").select("candidate_id").distinct(), "candidate_id", "left_anti"))
    # Any offer outranks any date: dates span fewer days than the offset.
    merit = F.col("offered").cast("long") * 10_000_000 + F.unix_date("last_date")
    ranked = running_totals(near.withColumn("merit", merit).withColumn("one", F.lit(1)), ["role_title"], "merit", ["one"],
                            tiebreak=["candidate_id"])
    ranked = stored(ranked.select("role_title", F.col("cum_one").alias("place"), "candidate_id", "offered", "last_date"), "near-misses")

    known = apps.select("role_id", "candidate_id").join(open_roles, "role_id").join(
        ranked.select("role_title", "candidate_id", "place"), ["role_title", "candidate_id"])
    nth = F.row_number().over(Window.partitionBy("role_id").orderBy("place"))
    # How many places are free before each one to skip; only those among the first picks move anything.
    skips = known.select("role_id", (F.col("place") - nth).alias("free_before")).where(F.col("free_before") < top).groupBy("role_id").agg(
        F.array(*[F.count_if(F.col("free_before") < n) + n for n in range(1, top + 1)]).alias("places"))
    first = F.array(*[F.lit(n).cast("long") for n in range(1, top + 1)])
    picks = open_roles.join(skips, "role_id", "left").select(
        "role_id", "role_title", F.posexplode(F.coalesce("places", first)).alias("at", "place"))
    return picks.join(ranked, ["role_title", "place"]).select(
        "role_id", (F.col("at") + 1).cast("long").alias("rank"), "candidate_id",
        F.when(F.col("offered"), "Offered").otherwise("Interviewed").alias("best_stage"), "last_date")
