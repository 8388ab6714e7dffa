"""Materialised warehouse layers shared by the jobs.

Raw topics are JSON text; parsing them is the costliest step of every job.
As in any layered warehouse, the detail layers are written once as typed
Parquet under the shared folder and every summary reads only the columns
(and, for change logs, the source-table partitions) it needs.

A layer is keyed by a fingerprint of its input files (path, size and
modification time), so new or changed input builds a new version; a build
is written to a private folder and renamed into place, so concurrent jobs
never read a half-written layer.
"""

from __future__ import annotations

import hashlib
import pathlib
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstream.session import shared_dir
from tillstream.sources.topics import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of the source that layers are built by, so a new release never reuses old ones."""
    h = hashlib.sha256()
    root = pathlib.Path(__file__).resolve().parents[1]
    for f in sorted(f for part in ("sources", "functions", "operators", "plans") for f in (root / part).glob("*.py")):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the code version and of the inputs' paths, total sizes, file
    counts and newest modification times."""
    h = hashlib.sha256(code_version().encode())
    for path in paths:
        fs, p = _fs(spark, path)
        summary = fs.getContentSummary(p)
        newest = fs.getFileStatus(p).getModificationTime()
        if fs.getFileStatus(p).isDirectory():
            for st in fs.listStatus(p):
                newest = max(newest, st.getModificationTime())
        h.update(f"{fs.makeQualified(p).toString()}|{summary.getLength()}|{summary.getFileCount()}|{newest}".encode())
    return h.hexdigest()[:24]


def log_identity(spark: SparkSession, path: str) -> str:
    """What stays the same while a log grows by new files: its path and its oldest file (and the code version)."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    files = [f for f in fs.listStatus(p) if not f.getPath().getName().startswith(("_", "."))] if status.isDirectory() else [status]
    oldest = min(((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files), default=None)
    return hashlib.sha256(f"{code_version()}|{fs.makeQualified(p).toString()}|{oldest}".encode()).hexdigest()[:24]


def materialized(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                 partition_by: list[str] | None = None) -> DataFrame:
    """Read layer ``name`` built from ``inputs``, building it first if absent."""
    target = f"{shared_dir(spark)}/layers/{name}/{fingerprint(spark, inputs)}"
    fs, tp = _fs(spark, target)
    if not fs.exists(tp):
        staging = f"{shared_dir(spark)}/layers/{name}/_building-{uuid.uuid4().hex}"
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        sfs, sp = _fs(spark, staging)
        if not sfs.rename(sp, tp) and not fs.exists(tp):
            raise RuntimeError(f"could not publish layer {name}")
        if sfs.exists(sp):
            sfs.delete(sp, True)
    try:
        return spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(build().schema).parquet(target)  # a partitioned layer without rows has no files


def topic_inputs(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, n) for n in names]


def build_together(*builds: Callable[[], object]) -> list:
    """Run independent builds (each one or more Spark jobs) at the same time.

    Spark schedules jobs submitted from several threads side by side, so
    independent layers share the cluster instead of waiting in line.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(builds))) as pool:
        return [f.result() for f in [pool.submit(b) for b in builds]]
