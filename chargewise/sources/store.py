"""Table storage: tables in parts whose changes readers see whole or not at all.

A table is a folder. Each load writes its rows into a folder of its own, split
by the table's part column (a run, a bucket), and then one small commit record,
written last, names the folder that holds each part. Readers follow the newest
record, so a load that stopped midway, or one still running, does not show, and
a reader that started earlier keeps the state it started with. A part that a
load does not name keeps its files.

A table may stand on a ``base``: an existing Parquet table that is only read.
Its rows count until a load replaces their part, so adopting a large table
copies nothing.

Earlier records stay, so :func:`roll_back` restores any of them. Files of
replaced parts are left to the store's lifecycle rules. One writer per table is
assumed; a second one fails when both write the same record.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewise.files import list_names, read_text, write_text
from chargewise.operators.snapshots import run_list
from chargewise.session import apply_required_conf

RUN_COLUMN = "_run_date"
_COMMITS = "_commits"
# Page bodies are megabytes of text: tables of them have this many to a file, so readers hold few at once.
PAGES_PER_FILE = 32


@dataclass(frozen=True)
class Version:
    """A table's state: the load that holds each part, or none for a part without rows."""

    number: int
    schema: dict
    column: str | None = None
    base: str | None = None
    parts: dict[str, str | None] = field(default_factory=dict)
    # What each part was made from, for tables derived part by part.
    origins: dict[str, str] = field(default_factory=dict)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as plain Parquet at ``path``, replacing what is there, and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def empty_partition(df: DataFrame, path: str, keys: dict[str, str]) -> None:
    """Replace one partition of the plain Parquet table at ``path`` with no rows.

    A dynamic overwrite leaves partitions alone that get no rows. ``df`` is
    empty and gives the columns.
    """
    names = df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    folder = "/".join(names.getPartitionPathString(column, value) for column, value in keys.items())
    df.drop(*keys).write.mode("overwrite").parquet(f"{path}/{folder}")


def latest(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The newest version of the table at ``path`` (or the one numbered ``number``); none if it has no commit."""
    numbers = [int(name[:-5]) for name in list_names(spark, f"{path}/{_COMMITS}") if name.endswith(".json")]
    if not numbers:
        return None
    return Version(**json.loads(read_text(spark, f"{path}/{_COMMITS}/{number or max(numbers):08d}.json")))


def _commit(spark: SparkSession, path: str, version: Version) -> None:
    write_text(spark, f"{path}/{_COMMITS}/{version.number:08d}.json", json.dumps(asdict(version)))


def adopt(spark: SparkSession, path: str, base: str, column: str = RUN_COLUMN) -> None:
    """Start a table at ``path`` that holds the rows of the Parquet table ``base`` without copying them."""
    _commit(spark, path, Version(1, json.loads(spark.read.parquet(base).schema.json()), column, base))


def stage(df: DataFrame, path: str, column: str | None) -> str:
    """Write rows for the table at ``path``; no reader sees them before :func:`commit`. Returns the load's name."""
    load = f"load={uuid.uuid4().hex}"
    writer = df.write.partitionBy(column) if column else df.write
    writer.parquet(f"{path}/{load}")
    return load


def staged_rows(spark: SparkSession, path: str, load: str) -> int:
    """Rows that a load wrote, counted from its files."""
    names = list_names(spark, f"{path}/{load}")
    return spark.read.parquet(f"{path}/{load}").count() if any("=" in n or n.startswith("part-") for n in names) else 0


def commit(df: DataFrame, path: str, column: str | None, load: str, emptied: Iterable[str] = (),
           origins: dict[str, str] | None = None) -> None:
    """Make a staged load current: it replaces the parts it holds, and those ``emptied`` hold nothing else."""
    spark = df.sparkSession
    before = latest(spark, path) or Version(0, {"type": "struct", "fields": []}, column)
    names = {f["name"] for f in before.schema["fields"]}
    fields = before.schema["fields"] + [f for f in json.loads(df.schema.json())["fields"] if f["name"] not in names]
    written = [name.split("=", 1)[1] for name in list_names(spark, f"{path}/{load}") if column and name.startswith(f"{column}=")]
    parts = {**before.parts, **dict.fromkeys(emptied), **dict.fromkeys(written if column else [""], load)}
    _commit(spark, path, replace(before, number=before.number + 1, schema={"type": "struct", "fields": fields}, parts=parts,
                                 origins={**before.origins, **(origins or {})}))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table at ``path``."""
    apply_required_conf(spark)
    version = latest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    schema = StructType.fromJson(version.schema)
    folders = [f"{path}/{load}/{version.column}={part}" if version.column else f"{path}/{load}"
               for part, load in sorted(version.parts.items()) if load]
    rows = (spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names) if folders
            else spark.createDataFrame([], schema))
    if version.base is None:
        return rows
    others = spark.read.parquet(version.base)
    if version.parts:
        others = others.where(~F.col(version.column).isin(list(version.parts)))
    return others.unionByName(rows, allowMissingColumns=True) if folders else others


@dataclass(frozen=True)
class Changes:
    """What happened to a table's runs since another table was derived from it."""

    runs: list[str]
    # New and replaced runs with the load that holds each, and runs that have no rows any more.
    new: dict[str, str]
    gone: dict[str, str]


def changes(spark: SparkSession, source: str, derived: str) -> Changes:
    """Compare the runs of the table at ``source`` with those that the table at ``derived`` was made from."""
    now, then = latest(spark, source), latest(spark, derived)
    origins = {run: now.parts.get(run) or now.base for run in run_list(read(spark, source), RUN_COLUMN)}
    known = then.origins if then else {}
    return Changes(list(origins), {run: origin for run, origin in origins.items() if known.get(run) != origin},
                   {run: "" for run in known if run not in origins and known[run]})


def derive(spark: SparkSession, source: str, path: str, make: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Bring the table at ``path`` up to date with the runs of ``source``; returns the runs made again.

    ``make`` turns rows of ``source`` into rows of the derived table, keeps the
    run column and treats each run by itself, so runs that did not change are
    not read.
    """
    found = changes(spark, source, path)
    if found.new or found.gone or latest(spark, path) is None:
        rows = make(read(spark, source).where(F.col(RUN_COLUMN).isin(list(found.new))))
        commit(rows, path, RUN_COLUMN, stage(rows, path, RUN_COLUMN), found.gone | found.new, found.new | found.gone)
    return list(found.new)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace all rows of the table at ``path`` at once and return it as stored."""
    commit(df, path, None, stage(df, path, None))
    return read(df.sparkSession, path)


def roll_back(spark: SparkSession, path: str, number: int) -> None:
    """Return the table at ``path`` to its version ``number``; repeating this changes nothing."""
    now, then = latest(spark, path), latest(spark, path, number)
    if replace(now, number=0) != replace(then, number=0):
        _commit(spark, path, replace(then, number=now.number + 1))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """A raw table, stored by run; every column, the run included, is text."""
    return read(spark, path)


def write_raw(df: DataFrame, path: str, emptied: Iterable[str] = ()) -> None:
    """Replace exactly the runs present in ``df``, and those ``emptied``, in the raw table at ``path``."""
    apply_required_conf(df.sparkSession)
    commit(df, path, RUN_COLUMN, stage(df, path, RUN_COLUMN), emptied)
