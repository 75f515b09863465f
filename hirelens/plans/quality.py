"""Data-quality audits: source-schema constraint violations and table sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.schemas import ALL_STAGES, NOT_NULL_COLUMNS, PRIMARY_KEYS
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def _rule(table: str, rule: str, violations) -> list:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), violations.cast("long").alias("violations")]


def constraint_audit(t: HiringTables) -> DataFrame:
    """Violations of keys, NOT NULL rules, the stage domain and foreign keys, over raw rows.

    Each table is scanned once for its key and NOT NULL counts; the three
    foreign keys are left-anti joins against the referenced key columns.
    Rules without violations are listed with 0.
    """
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = t.table(table)
        cols = NOT_NULL_COLUMNS[table]
        aggs = [F.count("*").alias("_rows"), F.count_distinct(key).alias("_keys")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(cols)]
        if table == "stage_events":
            aggs.append(F.count_if(~F.col("stage").isin(ALL_STAGES) | F.col("stage").isNull()).alias("_domain"))
        one = df.agg(*aggs)
        cells = ["'primary_key', _rows - _keys"]
        cells += [f"'not_null:{c}', _nn{i}" for i, c in enumerate(cols)]
        if table == "stage_events":
            cells.append("'stage_domain', _domain")
        parts.append(one.selectExpr(f"'{table}' as table_name",
                                    f"stack({len(cells)}, {', '.join(cells)}) as (rule, violations)"))
    firms = t.hiring_firms.select("client_id").distinct()
    cands = t.candidates.select("candidate_id").distinct()
    roles = t.vacancies.select("role_id").distinct()
    fks = [
        ("vacancies", "fk_client", t.vacancies.join(firms, "client_id", "left_anti")),
        ("stage_events", "fk_candidate", t.stage_events.join(cands, "candidate_id", "left_anti")),
        ("stage_events", "fk_role", t.stage_events.join(roles, "role_id", "left_anti")),
    ]
    for table, rule, orphans in fks:
        parts.append(orphans.agg(F.count("*").alias("n")).select(*_rule(table, rule, F.col("n"))))
    out = reduce(DataFrame.unionByName, [p.select("table_name", "rule", F.col("violations").cast("long")) for p in parts])
    return sort_small(out, "table_name", "rule")


def table_counts(t: HiringTables, names: list[str]) -> DataFrame:
    """Row count of each named table, repeated and invalid rows included."""
    parts = [t.table(n).agg(F.count("*").alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
             for n in names]
    return reduce(DataFrame.unionByName, parts)
