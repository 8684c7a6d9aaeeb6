"""Jobs that decide logged requests and change tables, over a folder that they share.

Each job continues from what all others have published there, decides the
requests that none of its earlier runs has, and publishes its changes together with
their outcomes. So jobs may run in any order, repeatedly and at the same time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.session import work_dir
from lodgekit.sources import Tables, TablesChanged, publish, read_folders


@dataclass
class Decided:
    """What a run has decided: its outcomes, whole tables that replace the old ones, and rows to add to others.

    ``last_ids`` has the last id of each table whose new rows are numbered ``last id + request_id``.
    """

    outcomes: DataFrame
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)


def outcomes_of(t: Tables, job: str) -> DataFrame | None:
    """The outcomes of all runs of ``job`` in the shared folder."""
    folders = t.published.tables.get(f"outcomes/{job}") if t.published else None
    return read_folders(t.spark, folders) if folders else None


Open = Callable[..., DataFrame]


def run_job(spark: SparkSession, base: str, output: str | None, job: str, decide: Callable[[Tables, Open], Decided]) -> DataFrame:
    """Let ``decide`` handle open requests; returns the outcomes of all runs.

    ``decide`` gets the tables and a function that leaves out of a request log what earlier
    runs have decided (of one ``source``, if the job's outcomes have several). Without
    ``output`` nothing is written and all requests are open. If another job changes a
    table that this one has read, ``decide`` is asked again.
    """
    if not output:
        return decide(Tables(spark, base), lambda log, source=None: log).outcomes
    work_dir(spark)
    while True:
        t = Tables(spark, base, output)
        done = outcomes_of(t, job)

        def open_(log: DataFrame, source: str | None = None) -> DataFrame:
            if done is None:
                return log
            return log.join((done.where(F.col("source") == source) if source else done).select("request_id"), "request_id", "left_anti")

        result = decide(t, open_)
        # The tables to write and the question whether there is anything to write use the same decisions.
        outcomes = result.outcomes.checkpoint()
        if done is not None and outcomes.isEmpty():
            return done
        highest = outcomes.agg(F.max("request_id")).first()[0] or 0
        last = {name: n + highest for name, n in result.last_ids.items()}
        name = f"outcomes/{job}"
        try:
            publish(spark, output, t.published, result.replaced, {**result.added, name: outcomes}, {*t.read, name}, last)
        except TablesChanged:
            continue
        return outcomes_of(Tables(spark, base, output), job)
