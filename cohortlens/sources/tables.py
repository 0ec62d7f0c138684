"""Publishing results: views, replaced tables and date-partitioned tables.

Tables live under a warehouse root folder that the caller passes in (on a
cluster, a folder below the shared ``spark.checkpoint.dir``). Namespaces map to
catalog databases whose locations sit under that root.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Where a relation goes that names no namespace of its own.
DEFAULT_NAMESPACE = "staging"
MARK = "TBLPROPERTIES ('created_by' = 'cohortlens')"


def schema_name(custom: str | None, default: str) -> str:
    """Namespace of a relation: a given name trimmed and used as is, else the default."""
    if custom is not None and custom.strip():
        return custom.strip()
    return default


def ensure_namespace(spark: SparkSession, name: str, root: str) -> None:
    """Create a namespace (database) located under ``root`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{root}/{name}.db'")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under ``name`` without storing it (a session view)."""
    df.createOrReplaceTempView(name)
    return df


def claim(spark: SparkSession, namespace: str | None, name: str, root: str, kind: str) -> str:
    """Catalog name of a relation to create or replace as a ``VIEW`` or ``TABLE``.

    Everything this library registers carries a mark. An entry without it belongs
    to someone else: it stays, and the call fails. An own entry of the other kind
    makes room; the files of a table stay.
    """
    namespace = schema_name(namespace, DEFAULT_NAMESPACE)
    ensure_namespace(spark, namespace, root)
    qualified = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(qualified):
        marks = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        if marks.get("created_by") != "cohortlens":
            raise ValueError(f"{qualified} exists and was not created by this library")
        found = "VIEW" if spark.catalog.getTable(qualified).tableType == "VIEW" else "TABLE"
        if found != kind:
            spark.sql(f"DROP {found} {qualified}")
    return qualified


def publish_sql_view(spark: SparkSession, namespace: str | None, name: str, select_sql: str, root: str) -> DataFrame:
    """A catalog view ``namespace.name`` defined by SQL text over catalog tables."""
    qualified = claim(spark, namespace, name, root, "VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} {MARK} AS {select_sql}")
    return spark.table(qualified)


def register_external(spark: SparkSession, namespace: str | None, name: str, path: str, schema: StructType, root: str) -> DataFrame:
    """Register Parquet files at ``path`` as the catalog table ``namespace.name``."""
    qualified = claim(spark, namespace, name, root, "TABLE")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({columns_sql(schema)}) USING parquet LOCATION '{path}' {MARK}")
    return spark.table(qualified)


def columns_sql(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def publish_table(df: DataFrame, namespace: str | None, name: str, root: str) -> DataFrame:
    """Replace the table ``namespace.name`` by ``df`` and return a reader of the new rows.

    The rows go to a new folder and the catalog entry moves there at the end. A
    stopped write leaves the previous table, and its readers keep their files.
    """
    path = f"{root}/{schema_name(namespace, DEFAULT_NAMESPACE)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    register_external(df.sparkSession, namespace, name, path, df.schema, root)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gathered(df: DataFrame, date_col: str = "reporting_date") -> DataFrame:
    """``df`` with the rows of a date together, so that a write by date gives few files.

    Adaptive execution splits a date too large for one task and merges small
    ones. It costs a shuffle of all rows, which a write of a few dates can spare.
    """
    return df.hint("rebalance", date_col)


def write_by_date(df: DataFrame, path: str, date_col: str = "reporting_date", mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by a date column, one folder per date."""
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("compression", "zstd")
        .partitionBy(date_col)
        .parquet(path)
    )


class Pointers:
    """Versions of a stored table, each named by a small pointer file of its own.

    A write puts its rows into folders that no other write uses and then adds a
    pointer by a rename; the highest pointer is current. Nothing is deleted or
    replaced, so a write that stops at any point leaves the table as it was, its
    readers keep their files, and the next write goes on from there.
    """

    POINTER = "_pointer-"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read_pointers(self, newest_only: bool) -> list[dict]:
        jvm, fs = self._fs()
        paths = [status.getPath() for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.POINTER}*")) or []]
        found = []
        for path in sorted(paths, key=lambda p: int(p.getName()[len(self.POINTER) :]))[-1 if newest_only else 0 :]:
            stream = fs.open(path)
            try:
                found.append(json.loads(jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()))
            finally:
                stream.close()
        return found

    def versions(self) -> list[dict]:
        """All pointers in order, with ``version`` and ``marker`` among their entries."""
        return self._read_pointers(newest_only=False)

    def current(self) -> dict | None:
        """The newest pointer, or None before the first write."""
        return next(iter(self._read_pointers(newest_only=True)), None)

    def next_version(self) -> tuple[int, str]:
        """Number of the next version and a folder name that only this write uses."""
        info = self.current()
        version = 1 if info is None else int(info["version"]) + 1
        return version, f"{version:06d}-{uuid.uuid4().hex[:12]}"

    def switch(self, info: dict) -> dict:
        """Make the written version ``info`` the current one."""
        jvm, fs = self._fs()
        draft = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(json.dumps(info).encode("utf-8"))
        finally:
            out.close()
        if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.POINTER}{info['version']:06d}")):
            raise RuntimeError(f"version {info['version']} of {self.root} was written by another job")
        return info

    def register(self, namespace: str | None, name: str, schema: StructType, keys: dict[str, str], parts: list[tuple[tuple, str]], root: str) -> str:
        """Register folders of the current version as a partitioned catalog table; returns its name.

        ``keys`` are the partition columns with their types, ``parts`` their values
        and the folder of each partition. The entry of the version before stays
        for its readers, older ones are dropped; their files stay.
        """
        version = self.current()["version"]
        qualified = claim(self.spark, namespace, f"{name}_v{version}", root, "TABLE")
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        columns = columns_sql(StructType([f for f in schema.fields if f.name not in keys]))
        by = ", ".join(f"`{key}` {kind}" for key, kind in keys.items())
        self.spark.sql(f"CREATE TABLE {qualified} ({columns}, {by}) USING parquet PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) LOCATION '{self.root}/catalog' {MARK}")
        added = [
            f"PARTITION ({', '.join(f"`{key}` = '{value}'" for key, value in zip(keys, values, strict=True))}) LOCATION '{path}'"
            for values, path in parts
        ]
        for at in range(0, len(added), 500):
            self.spark.sql(f"ALTER TABLE {qualified} ADD {' '.join(added[at : at + 500])}")
        if version > 2:
            self.spark.sql(f"DROP TABLE IF EXISTS {claim(self.spark, namespace, f'{name}_v{version - 2}', root, 'TABLE')}")
        return qualified


class VersionedTable(Pointers):
    """A table that every write replaces as a whole."""

    def read(self, schema=None) -> DataFrame | None:
        info = self.current()
        if info is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(info["path"])

    def draft(self, df: DataFrame, marker: str | None = None) -> dict:
        """Write ``df`` as a version that readers see once ``switch`` is called with the result."""
        version, name = self.next_version()
        path = f"{self.root}/v{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return {"version": version, "path": path, "marker": marker}

    def write(self, df: DataFrame, marker: str | None = None) -> dict:
        """Write ``df`` as the next version and switch to it."""
        return self.switch(self.draft(df, marker))


class DatedTable(Pointers):
    """A table by date whose pointers name the folder of every date.

    A write replaces some dates: their rows go to a new folder, and the new
    pointer names it for them and the former folders for all other dates. So all
    dates change together, at the one moment of the switch.
    """

    def __init__(self, spark: SparkSession, root: str, date_col: str = "reporting_date"):
        super().__init__(spark, root)
        self.date_col = date_col

    def dates(self) -> dict[dt.date, str]:
        """Folder of every stored date."""
        info = self.current()
        return {dt.date.fromisoformat(day): f"{self.root}/{folder}" for day, folder in info["dates"].items()} if info else {}

    def columns(self) -> list[str]:
        """All columns that a write has had, in order of their first use."""
        info = self.current()
        return info["columns"] if info else []

    def read(self, schema: StructType, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Rows of the dates in ``[start, end)``; other dates' files are not even listed.

        Columns of ``schema`` that the files of a date lack are NULL there.
        """
        folders = [path for day, path in self.dates().items() if (start is None or day >= start) and (end is None or day < end)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, StructField("commit", StringType())])
        return self.spark.read.schema(stored).option("basePath", self.root).parquet(*folders).select(*schema.names)

    def write(
        self, df: DataFrame, marker: str | None = None, keep_others: bool = True, rest: Callable[[str], DataFrame | None] | None = None
    ) -> dict:
        """Replace the dates that ``df`` holds, or with ``keep_others`` off all dates.

        ``rest`` is called with the folder of the written rows, which no reader sees
        yet. Rows that it returns, with the columns of ``df``, join them.
        """
        version, name = self.next_version()
        folder = f"commit={name}"
        self.store(df, f"{self.root}/{folder}")
        more = rest(f"{self.root}/{folder}") if rest else None
        if more is not None:
            write_by_date(more, f"{self.root}/{folder}", self.date_col, "append")
        jvm, fs = self._fs()
        prefix = f"{self.date_col}="
        written = [status.getPath().getName() for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}"))]
        new = {name[len(prefix) :]: f"{folder}/{name}" for name in written if name.startswith(prefix)}
        old = (self.current() if keep_others else None) or {"dates": {}, "columns": []}
        columns = [*old["columns"], *(c for c in df.columns if c not in old["columns"])]
        return self.switch({"version": version, "marker": marker, "columns": columns, "dates": old["dates"] | new})

    def store(self, df: DataFrame, path: str) -> None:
        write_by_date(df, path, self.date_col)

    def publish(self, namespace: str | None, name: str, schema: StructType, root: str, derived: dict[str, str] | None = None) -> DataFrame:
        """Show the current version as the catalog view ``namespace.name``.

        ``derived`` has the SQL text of columns that the view makes from stored ones.

        The view reads a partitioned table of this version alone, so readers
        change from one version to the next at once. Entries of versions before
        the last one are dropped; their files stay.
        """
        parts = [((day,), path) for day, path in self.dates().items()]
        qualified = self.register(namespace, name, schema, {self.date_col: "date"}, parts, root)
        columns = ", ".join(f"{(derived or {}).get(c, f'`{c}`')} AS `{c}`" for c in schema.names)
        return publish_sql_view(self.spark, namespace, name, f"SELECT {columns} FROM {qualified}", root)
