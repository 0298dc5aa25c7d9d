"""Which input files a stored table was built from.

Published tables carry a tag of their inputs, so a report never reads an index
older than the data, and nothing is written again while the data stay the
same.  Tables that grow with the delivery log remember the files they have
read: new files are added, and a changed one starts the table anew, as does
any change to the lookup tables beside the log.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverscore.sources import versioned
from riverscore.sources.tables import table_path

_FILE = ("path", "length", "modified")


def input_files(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> DataFrame:
    """Path, length and modification time of every file of the given tables.

    Contents aren't read, so files of any size share a task: there are about as many
    tasks as cores.  That setting is kept in a session of its own.
    """
    listing = spark.newSession()
    listing.conf.set("spark.sql.files.maxPartitionBytes", str(2**60))
    files = listing.read.format("binaryFile").load([table_path(data_dir, name) for name in tables])
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def input_version(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """A tag that changes whenever a file of the tables is added, removed or changed."""
    state = input_files(spark, data_dir, tables).agg(
        F.count("*"), F.sum(F.xxhash64(*_FILE).cast("decimal(38,0)"))
    )
    return hashlib.sha1(str(tuple(state.first())).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Progress:
    """Where a growing table is kept, and which files it hasn't read."""

    base: str
    run: str
    started: bool
    unread: list[str]
    files: DataFrame

    @property
    def root(self) -> str:
        return f"{self.base}/{self.run}"


def progress(spark: SparkSession, base: str, files: DataFrame, lookups: str = "") -> Progress:
    """Go on with the table under ``base``, or start a new one if what it has read has changed.

    ``files`` are those of the log, and ``lookups`` is the version of the other tables
    that the table depends on.  Unread files stay unread until :func:`remember`.
    """
    files = files.withColumn("lookups", F.lit(lookups))
    read = versioned.read_current(spark, f"{base}/files", files.withColumn("run", F.lit("")).schema)
    last = read.select("run", "lookups").first()
    started = last is not None and last["lookups"] == lookups and read.join(files, list(_FILE), "left_anti").isEmpty()
    run = last["run"] if started else f"run-{uuid.uuid4().hex}"
    unread = files.join(read, list(_FILE), "left_anti") if started else files
    paths = sorted(row["path"] for row in unread.select("path").collect())
    return Progress(base, run, started, paths, files)


def remember(spark: SparkSession, seen: Progress) -> None:
    """Note that the table has read all files of ``seen``."""
    if seen.unread:
        versioned.replace_table(spark, f"{seen.base}/files", seen.files.withColumn("run", F.lit(seen.run)))
