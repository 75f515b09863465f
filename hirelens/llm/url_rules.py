"""Allow and block verdicts for urls from rules on hosts and paths."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.tables import read_table

# Ends every label of a key and sorts before all that a host can hold.
END = "\x01"
# Rules swept in one pass; longer lists take several passes over the sorted pages.
RULES_PER_PASS = 200_000


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_key(host: str) -> str:
    """Labels from the top-level domain down, so that a host's key is a prefix of its subdomains' keys."""
    return END.join(reversed(host.split("."))) + END


def _host(url: Column) -> Column:
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def _path(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _sweep(rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Meet pages in key order with rules in key order, keeping the rules that enclose the current host on a stack."""
    ahead = sorted(((host_key(r.host.lower()), r) for r in rules), reverse=True)
    stack: list[tuple[str, Rule]] = []
    last = None
    for batch in batches:
        found = []
        for key, path, best in zip(*(batch.column(c).to_pylist() for c in ("key", "path", "rule"))):
            if key != last:
                while ahead and ahead[-1][0] <= key:
                    start, rule = ahead.pop()
                    while stack and not start.startswith(stack[-1][0]):
                        stack.pop()
                    stack.append((start, rule))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                last = key
            fitting = [(len(r.host + r.path), r.verdict, r.host + r.path) for _, r in stack if path.startswith(r.path)]
            if best is not None:
                fitting.append((len(best["text"]), best["verdict"], best["text"]))
            if fitting:
                _, verdict, text = max(fitting)
                best = {"text": text, "verdict": verdict}
            found.append(best)
        column = pa.array(found, pa.struct([("text", pa.string()), ("verdict", pa.string())]))
        yield batch.set_column(batch.schema.get_field_index("rule"), "rule", column)


def judged(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    Hosts are keyed by their labels in reverse, which makes everything that a
    rule's host encloses one interval of keys. Pages are range-partitioned and
    sorted by key and swept together with the sorted rules. The longest rule
    that fits wins; of two with equal text, block wins. A page that no rule fits
    gets ``default`` and a null rule.

    The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``; a
    null url or one without ``://`` has an empty host and path. A path that is
    empty does not start with ``/``. Page ids split pages of one host over
    tasks. Repeated rows are judged each; other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    rows = pages.select("page_id", _host(url).alias("host"), _path(url).alias("path"))
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.", -1)), END), F.lit(END))
    rows = rows.select("*", key.alias("key"), F.lit(None).cast("struct<text: string, verdict: string>").alias("rule"))
    rows = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key")
    for at in range(0, len(rules), RULES_PER_PASS):
        some = tuple(rules[at:at + RULES_PER_PASS])
        rows = rows.mapInArrow(lambda batches, some=some: _sweep(some, batches), rows.schema)
    return rows.select("page_id", "host", "path", F.col("rule.text").alias("rule"),
                       F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, location: str) -> DataFrame:
    """Verdicts for all ``pages`` under the standing rules."""
    return judged(read_table(spark, location, "pages"))
