"""Join helpers that keep dimension joins cheap and skew-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session setting that bounds how many rows a side may have to be broadcast.
BROADCAST_ROWS_CONF = "hirelens.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None, sized_by: DataFrame | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The rows counted are those of ``sized_by`` when given: a stored table
    that bounds the size of ``df`` (for example the vacancy table for a
    vacancy-to-firm join), so the check never has to compute ``df`` itself.
    The check reads at most ``max_rows + 1`` rows, so its cost is bounded
    whatever the table size. A larger side is returned unhinted: the join
    becomes a shuffle join, where adaptive execution can still switch to a
    broadcast from runtime sizes and splits skewed partitions.

    Use it for stored dimension tables. Small tables derived by an
    aggregation are better left to adaptive execution, which measures them
    after the shuffle instead of computing them twice.
    """
    if max_rows is None:
        conf = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
        max_rows = int(conf) if conf else DEFAULT_BROADCAST_ROWS
    n = (df if sized_by is None else sized_by).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def firm_vacancies(vacancies: DataFrame, firms: DataFrame, columns: list[str]) -> DataFrame:
    """Vacancies whose firm exists, with the requested vacancy and firm columns.

    ``columns`` may name any vacancy or firm column; ``role_id`` is always kept.
    """
    firm_cols = [c for c in columns if c in ("client_name", "industry")]
    vac_cols = [c for c in columns if c not in firm_cols and c != "role_id"]
    f = firms.select("client_id", *firm_cols)
    v = vacancies.select("role_id", "client_id", *[c for c in vac_cols if c != "client_id"])
    out = v.join(broadcast_if_small(f), "client_id", "inner")
    return out.select("role_id", *[c for c in columns if c != "role_id"])


def vacancy_dimension(vacancies: DataFrame, firms: DataFrame, columns: list[str]) -> DataFrame:
    """``firm_vacancies`` prepared as the small side of a join to events.

    Broadcast when the vacancy table is within the broadcast bound, so a
    mass-hiring vacancy never concentrates its events in one join task;
    otherwise a shuffle join with adaptive skew splitting.
    """
    return broadcast_if_small(firm_vacancies(vacancies, firms, columns), sized_by=vacancies)
