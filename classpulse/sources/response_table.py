"""The stored response table: versions of each survey family, and a manifest that names the current ones.

A write puts its rows into a folder of their own and then adds a manifest.
Readers follow the newest manifest, so they see the state before the write
or the one after it, never a mixture, and a write that stops halfway
changes nothing. Folders that no manifest needs any longer are left for the
storage's own retention rules.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.ingest import RESPONSE_COLUMNS, RESPONSE_SCHEMA

#: What a stored row has beside the response: when it was written, and whether it takes part in ratings (no null in it).
STORED_SCHEMA = RESPONSE_SCHEMA + ", refreshed_at timestamp_ntz, complete boolean"
_MANIFESTS = "manifests"


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _entries(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, target = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(target)) if fs.exists(target) else []


def _versions(spark: SparkSession, path: str) -> list[int]:
    return [int(name[:-5]) for name in _entries(spark, f"{path}/{_MANIFESTS}") if name.endswith(".json")]


def read_manifest(spark: SparkSession, path: str) -> dict:
    """The newest manifest: ``version``, ``families`` with their folders and refresh times, and ``source``."""
    versions = _versions(spark, path)
    if not versions:
        return {"version": 0, "families": {}, "source": None}
    text = spark.read.option("wholetext", True).text(f"{path}/{_MANIFESTS}/{max(versions):012d}.json").first()[0]
    return json.loads(text)


def publish_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    """Add a manifest in one step; another writer that came first with the same version is an error."""
    name = f"{manifest['version']:012d}.json"
    fs, draft = _file_system(spark, f"{path}/{_MANIFESTS}/.{uuid.uuid4().hex}")
    _, final = _file_system(spark, f"{path}/{_MANIFESTS}/{name}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(manifest).encode("utf-8")))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        fs.delete(draft, False)
        raise RuntimeError(f"version {manifest['version']} of {path} was written by another job; run this one again")


def write_responses(responses: DataFrame, path: str, refreshed_at: dt.datetime | None = None,
                    supplied: list[str] | None = None, keep_if_empty: bool = True, source: str | None = None) -> bool:
    """Replace the families in ``responses`` and keep the others; every row carries the refresh time.

    ``responses`` is computed once. ``supplied`` names further families that
    this write stands for: without rows here, they become empty. A result
    without any row leaves all of the table as it was (returns False), so that
    a failed export can't wipe it, unless ``keep_if_empty`` is off.
    ``source`` describes the input, for later readers.
    """
    spark = responses.sparkSession
    before = read_manifest(spark, path)
    stamp = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    whole = F.lit(True)
    for column in RESPONSE_COLUMNS:
        if column not in ("comment", "instructor"):
            whole = whole & F.col(column).isNotNull()
    folder = f"data/{uuid.uuid4().hex}"
    out = responses.select(*RESPONSE_COLUMNS, F.lit(stamp.isoformat(" ")).cast("timestamp_ntz").alias("refreshed_at"),
                           whole.alias("complete"), F.col("family").alias("part"))
    # Sorted by start within a file, so that reports on recent weeks skip most of it.
    out.sortWithinPartitions("part", "started_at").write.partitionBy("part").parquet(f"{path}/{folder}")
    parts = [name for name in _entries(spark, f"{path}/{folder}") if name.startswith("part=")]
    if not parts and keep_if_empty:
        if source:
            publish_manifest(spark, path, before | {"version": before["version"] + 1, "source": source})
        return False
    found = {}
    for part in parts:
        family = spark.read.schema(STORED_SCHEMA).parquet(f"{path}/{folder}/{part}").select("family").first()[0]
        found[family] = {"folder": f"{folder}/{part}", "refreshed_at": stamp.isoformat(" ")}
    kept = {family: entry for family, entry in before["families"].items() if family not in (supplied or [])}
    publish_manifest(spark, path, {"version": before["version"] + 1, "families": kept | found, "source": source})
    return True


def stored_responses(spark: SparkSession, path: str) -> DataFrame:
    """All current rows with their refresh time and whether they are ``complete``; none if nothing was written yet."""
    folders = [f"{path}/{entry['folder']}" for entry in read_manifest(spark, path)["families"].values()]
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(*folders)


def has_versions(spark: SparkSession, path: str) -> bool:
    return bool(_versions(spark, path))
