"""Cleaning when one record has very many copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.operators import cleaning
from hirelens.operators.joins import BROADCAST_ROWS_CONF
from hirelens.schemas import CANDIDATES


def test_many_copies_are_merged_before_they_meet(spark):
    # Made-up records: 20,000 copies of one, with and without a known salary, and a few others.
    rows = spark.range(20_000).select((F.lit(30_000) - F.col("id")).alias("candidate_id"), F.lit("referral ").alias("source_channel"),
                                      F.lit("x").alias("role_applied"), F.lit(3).alias("years_experience"),
                                      F.when(F.col("id") % 2 == 0, 50_000).alias("expected_salary"), F.lit("2024-01-01").cast("date").alias("date_sourced"))
    others = spark.createDataFrame([(1, None, "x", 3, 50_000, None), (2, None, "x", 3, 50_000, None), (3, "Referral", "x", 4, 50_000, None)], CANDIDATES)
    rows = rows.unionByName(others).repartition(4)
    for few in ("200000", "0"):
        spark.conf.set(BROADCAST_ROWS_CONF, few)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            cleaned = cleaning.clean_candidates(rows)
            found = {r.candidate_id: (r.source_channel, r.expected_salary, r.salary_imputed) for r in cleaned.collect()}
        finally:
            spark.conf.unset(BROADCAST_ROWS_CONF)
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert found == {1: (None, 50_000, False), 3: ("Referral", 50_000, False), 10_001: ("Referral", 50_000, True)}
        # Copies are reduced both before and after the rows are dealt by their content.
        plan = cleaned._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("min_by") >= 2
    assert {(r.candidate_id, r.kept_id) for r in cleaning.dropped_copies(others).collect()} == {(2, 1)}
