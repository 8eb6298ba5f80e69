"""Several tables published together as one version.

A version's tables are written below a folder of their own. Only when all are
complete is an empty file created that names the version as the current one. That is
a single step of the file system, so readers get all tables of one version or all of
the version before, also while a publish runs or after it has failed. Going back to an
earlier version creates another such file. Versions are never changed or deleted.

One run publishes at a time; two at once would claim the same number, and the second fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchcredit.sources.tables import file_system, new_run_dir


@dataclass(frozen=True)
class Version:
    number: int
    folder: str


def _entries(spark: SparkSession, root: str) -> list[Version]:
    """What was made current below ``root``, oldest first."""
    fs, path = file_system(spark, f"{root}/current")
    names = sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []
    parts = [name.split(".") for name in names if not name.startswith(("_", "."))]
    return [Version(int(number), f"{root}/versions/{folder}") for _, number, folder in parts]


def _make_current(spark: SparkSession, root: str, version: Version, entries: int) -> None:
    name = f"{entries:010}.{version.number}.{version.folder.rpartition('/')[2]}"
    fs, path = file_system(spark, f"{root}/current/{name}")
    fs.create(path, False).close()


def published(spark: SparkSession, root: str) -> dict[int, Version]:
    """All versions by number."""
    return {v.number: v for v in _entries(spark, root)}


def current(spark: SparkSession, root: str) -> Version | None:
    """The version that readers get now; read all tables of one look-up."""
    entries = _entries(spark, root)
    return entries[-1] if entries else None


def read_version(spark: SparkSession, version: Version, table: str) -> DataFrame:
    return spark.read.parquet(f"{version.folder}/{table}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> Version:
    """Write all tables, then make them the current version."""
    entries = _entries(spark, root)
    version = Version(max((v.number for v in entries), default=0) + 1, new_run_dir(spark, "version", f"{root}/versions"))
    for name, df in tables.items():
        df.write.parquet(f"{version.folder}/{name}")
    _make_current(spark, root, version, len(entries))
    return version


def go_back(spark: SparkSession, root: str, number: int) -> Version:
    """Make an earlier version the current one again."""
    version = published(spark, root)[number]
    _make_current(spark, root, version, len(_entries(spark, root)))
    return version
