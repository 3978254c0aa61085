"""Where jobs put the files they make.

Every job that writes intermediate or result files puts them under the shared checkpoint folder
that the cluster names in ``spark.checkpoint.dir``. A machine-local folder would vanish with the
executor that wrote it, so no job falls back to one: an unset setting is an error.
"""

from __future__ import annotations

import hashlib
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingCheckpointDir(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder every executor can reach before running jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder name for one run of a job, under the checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return posixpath.join(checkpoint_root(spark), "geoenrich", f"{label}-{stamp}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back.

    For tables made round by round: unlike a checkpoint, the result carries no constraints of the plan that
    made it, which the optimizer would combine anew in every round.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join(*parts: str) -> str:
    """Join path parts with ``/`` whatever the local OS, as Hadoop paths use."""
    return posixpath.join(*parts)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing plain file."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small UTF-8 file, or None when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file; refuses to replace an existing one."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def is_within(child: str, parent: str) -> bool:
    """Whether ``child`` equals ``parent`` or lies inside it (textual, after normalising)."""
    c = _norm(child)
    p = _norm(parent)
    return c == p or c.startswith(p + "/")


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """The first of ``path``, ``path-2``, ``path-3``, ... that a job wrote to its end."""
    for candidate in _copies(path):
        if not path_exists(spark, candidate):
            return None
        if path_exists(spark, join(candidate, "_SUCCESS")):
            return candidate


def next_copy(spark: SparkSession, path: str) -> str:
    """The first of ``path``, ``path-2``, ``path-3``, ... that does not exist.

    A job that was stopped while it wrote leaves a part of its output; its restart writes beside it.
    """
    return next(c for c in _copies(path) if not path_exists(spark, c))


def _copies(path: str) -> Iterator[str]:
    yield path
    yield from (f"{path}-{n}" for n in itertools.count(2))


def fingerprint(df: DataFrame) -> str:
    """What identifies a table's content in every session: its plan, and its files' names, sizes and times.

    Tables that are not read from files are identified by all their rows.
    """
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())
    if not df._jdf.queryExecution().analyzed().metadataOutput().isEmpty():
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        rows = files.select(F.xxhash64(*files.columns).alias("h"))
    else:
        plan = df.schema.simpleString()
        rows = df.select(F.xxhash64(*df.columns).alias("h"))
    found = rows.agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{plan}|{found[0]}|{found[1]}".encode()).hexdigest()


def _norm(path: str) -> str:
    s = path
    if s.startswith("file://"):
        s = s[len("file://"):]
    elif s.startswith("file:"):
        s = s[len("file:"):]
    return posixpath.normpath(s)
