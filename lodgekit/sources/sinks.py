"""Writers for job outputs.

Parquet tables accept no row-level UPDATE or DELETE, so a job that changes
rows writes a *new snapshot* folder, and one that only adds rows a new folder
beside the others. What a table consists of is listed in a small file under
``_published``, one per version; readers take the newest. So a change that
spans several tables (a hotel delete touches hotels, rooms and bookings)
becomes visible all at once, only after every table is written.

Jobs may share such a folder. One that read a table which another has changed
since cannot publish (``TablesChanged``): it decides again on the new tables.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def new_run() -> str:
    """A run id; ids sort by the time at which their runs began."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write has finished, as their ``_SUCCESS`` file tells."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(x.getPath().getParent().toString() for x in found or [])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path.

    The default refuses to replace existing data; jobs write every run to a
    fresh folder and publish it with ``publish_snapshots``.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_run(df: DataFrame, folder: str) -> str:
    """Write a report that may be made again: to a new ``run=RUN`` folder under ``folder``."""
    return write_table(df, f"{folder.rstrip('/')}/run={new_run()}")


class TablesChanged(Exception):
    """A table that a job has read was changed before the job could publish."""


@dataclass(frozen=True)
class Published:
    """One version of the tables in a folder: the Parquet folders of each, and the greatest id each has given out."""

    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)


def published(spark: SparkSession, root: str) -> Published:
    """The newest version of the tables under ``root``; version 0 has none."""
    pointers = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_published/*.json")
    found = pointers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pointers)
    names = sorted(x.getPath().toString() for x in found or [])
    return Published(**json.loads(spark.read.text(names[-1], wholetext=True).first()[0])) if names else Published()


def _write_version(spark: SparkSession, root: str, new: Published) -> bool:
    """Write the file of a version, whole and only if there is none yet; False if there is."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_published/{new.version:012d}.json")
    fs = final.getFileSystem(conf)
    final = fs.makeQualified(final)
    draft = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(vars(new), sort_keys=True).encode()))
    out.close()
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, keep_existing)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


#: So many parts of a table, or merged parts of the same level, are merged into one.
MERGE_PARTS = 32


def _with_merged_parts(spark: SparkSession, root: str, name: str, folders: list[str]) -> list[str]:
    """The folders of a table, with those of a level merged into one of the next level once there are many."""
    level, kind = 0, "/part="
    while len(many := [f for f in folders if kind in f]) >= MERGE_PARTS:
        level += 1
        kind = f"/merged={level}-"
        folders = [f for f in folders if f not in many] + [write_table(read_folders(spark, many), f"{root}/{name}{kind}{new_run()}")]
    return folders


def publish(
    spark: SparkSession,
    root: str,
    before: Published,
    replaced: dict[str, DataFrame],
    added: dict[str, DataFrame],
    read: Collection[str] = (),
    last_ids: dict[str, int] | None = None,
    run_id: str | None = None,
) -> None:
    """Write new snapshots (``replaced``) and new rows (``added``) and make them one new version.

    ``before`` is the version that the job began with, ``read`` the tables it
    read. If another job has changed one of these, or one that is replaced,
    nothing is published and TablesChanged is raised; other changes are kept.
    Of the many parts that runs add to a table over time, a reader meets only a few.
    """
    run, root = run_id or new_run(), root.rstrip("/")
    snapshots = {n: [write_table(df, f"{root}/{n}/snapshot={run}")] for n, df in replaced.items()}
    parts = {n: [write_table(df, f"{root}/{n}/part={run}")] for n, df in added.items()}
    while True:
        now = published(spark, root)
        moved = [n for n in {*read, *replaced} if now.tables.get(n) != before.tables.get(n)]
        if moved:
            raise TablesChanged(f"changed since this run began: {', '.join(sorted(moved))}")
        tables = {**now.tables, **snapshots}
        tables |= {n: _with_merged_parts(spark, root, n, tables.get(n, []) + folders) for n, folders in parts.items()}
        ids = {n: max(i, now.last_ids.get(n, 0)) for n, i in (last_ids or {}).items()}
        if _write_version(spark, root, Published(now.version + 1, tables, {**now.last_ids, **ids})):
            return


def publish_snapshots(spark: SparkSession, root: str, tables: dict[str, DataFrame], run_id: str | None = None) -> None:
    """Replace each table under ``root``; readers see all of them change together."""
    publish(spark, root, published(spark, root), tables, {}, run_id=run_id)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` in the newest version under ``root``."""
    folders = published(spark, root).tables.get(name)
    if not folders:
        raise FileNotFoundError(f"no published table {name} under {root}")
    return read_folders(spark, folders)


def read_folders(spark: SparkSession, folders: list[str], schema: str | None = None) -> DataFrame:
    """The rows of several Parquet folders; what their names say (``part=RUN``) is no column."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("recursiveFileLookup", "true").parquet(*folders)


def append_rows(df: DataFrame, table_root: str, run_id: str | None = None) -> str:
    """Append rows to a table kept as a folder of parts: a new ``part=RUN`` folder, nothing rewritten.

    The write commits atomically, so readers of ``table_root`` see either
    none or all of the new rows. Returns the folder written.
    """
    run = run_id or new_run()
    return write_table(df, f"{table_root.rstrip('/')}/part={run}")


def has_parts(spark: SparkSession, table_root: str) -> bool:
    """True when at least one part has been appended under ``table_root``."""
    return bool(committed(spark, f"{table_root.rstrip('/')}/part=*"))


def read_parts(spark: SparkSession, table_root: str, schema: str | None = None) -> DataFrame:
    """Every committed part appended under ``table_root``."""
    reader = spark.read.option("basePath", table_root)
    if schema is not None:
        reader = reader.schema(f"{schema}, part string")
    return reader.parquet(*committed(spark, f"{table_root.rstrip('/')}/part=*")).drop("part")
