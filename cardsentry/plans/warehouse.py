"""A warehouse of Parquet tables with all-or-nothing loads.

Parquet has no transactions, so every load writes its tables into fresh folders
(``<root>/<table>/load=<id>/attempt=<uuid>``) and then appends one *commit record*
to ``<root>/_commits``. Readers only follow folders named by commit records, so a
load that stops half-way is invisible, and its retry simply writes new folders under
the same load id. Nothing is ever overwritten or deleted.

* Snapshot tables (dimensions, marks, staging) are read from the latest commit that
  wrote them.
* Append tables (facts, report) are the union of every commit that wrote them.
* Transactions lie in partitions by day and by a hash of the card, so that a load can
  read only the days and cards it reaches.
* A reset is a commit record too: tables it names read as empty until written again.
* The processed-batch ledger is derived from the commit records themselves.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry import schemas

APPEND_TABLES = {"dwh_fact_transactions", "dwh_fact_passport_blacklist", "rep_fraud"}
# Tables a reset empties: file staging, both facts, terminals, the report, the ledger.
RESET_TABLES = ("stg_transactions", "stg_terminals", "stg_passport_blacklist",
                "dwh_fact_transactions", "dwh_fact_passport_blacklist", "dwh_dim_terminals",
                "rep_fraud", "meta_file_load", "fact_days")
# Partitions of the transaction fact. Stored folders rely on the number of card parts.
FACTS = "dwh_fact_transactions"
CARD_PARTS = 4
FACT_LAYOUT = (T.StructType().add("trans_day", T.DateType()).add("card_part", T.IntegerType())
               .add("load", T.LongType()).add("attempt", T.StringType()))

COMMIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_token", T.StringType()),
    T.StructField("processed_dt", T.TimestampNTZType()),
    T.StructField("written", T.MapType(T.StringType(), T.StringType())),
    T.StructField("cleared", T.ArrayType(T.StringType())),
])


def card_part() -> Column:
    """The partition that holds a card's transactions."""
    return F.pmod(F.xxhash64("card_num"), F.lit(CARD_PARTS)).cast("int")


@dataclass(frozen=True)
class Commit:
    load_id: int
    kind: str
    file_token: str | None
    processed_dt: dt.datetime | None
    written: dict[str, str]
    cleared: list[str]


class Warehouse:
    """Typed warehouse tables under one root folder (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None

    # ---- commit records ------------------------------------------------------------
    def commits(self) -> list[Commit]:
        """Committed loads in order. Commit records are tiny: one row per load."""
        if self._commits is None:
            path = f"{self.root}/_commits"
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(path).collect()
            except Exception as exc:  # no commit folder yet: an empty warehouse
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._commits = sorted(
                (Commit(r.load_id, r.kind, r.file_token, r.processed_dt,
                        dict(r.written or {}), list(r.cleared or [])) for r in rows),
                key=lambda c: c.load_id)
        return self._commits

    def next_load_id(self) -> int:
        done = self.commits()
        return (done[-1].load_id + 1) if done else 1

    def _since_reset(self, table: str) -> list[Commit]:
        out: list[Commit] = []
        for c in self.commits():
            if table in c.cleared:
                out = []
            if table in c.written or (table == "meta_file_load" and c.kind == "day"):
                out.append(c)
        return out

    def commit(self, load_id: int, kind: str, written: dict[str, str],
               file_token: str | None = None, processed_dt: dt.datetime | None = None,
               cleared: list[str] | None = None) -> None:
        """Publish a load: after this single small write its tables become visible."""
        self.commit_all([Commit(load_id, kind, file_token, processed_dt, dict(written), list(cleared or []))])

    def commit_all(self, loads: list[Commit]) -> None:
        """Publish several loads at once, with a single small write."""
        rows = [(c.load_id, c.kind, c.file_token, c.processed_dt, c.written, c.cleared) for c in loads]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists")
         .parquet(f"{self.root}/_commits/load={loads[0].load_id}/attempt={uuid.uuid4().hex}"))
        if self._commits is not None:
            self._commits = self._commits + loads

    # ---- tables --------------------------------------------------------------------
    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], schemas.TABLES[table])

    def new_folder(self, table: str, name: str) -> str:
        """A folder of ``table`` that nothing has been written to."""
        return f"{self.root}/{table}/{name}/attempt={uuid.uuid4().hex}"

    def write(self, table: str, df: DataFrame, load_id: int) -> str:
        """Write ``df`` as this load's version of ``table``; returns the folder."""
        path = self.new_folder(table, f"load={load_id}")
        schema = schemas.TABLES[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if table == FACTS:
            out = out.withColumn("trans_day", F.to_date("trans_date")).withColumn("card_part", card_part())
            out.hint("rebalance", "trans_day", "card_part").write.partitionBy("trans_day", "card_part").parquet(path)
        else:
            out.write.mode("errorifexists").parquet(path)
        return path

    def write_loads(self, table: str, rows: DataFrame, written: dict[int, dict[str, str]]) -> DataFrame:
        """Write several loads' versions of ``table`` in one job and return them read back.

        ``rows`` name their load id in ``load``. Each load gets a folder of its own, as from
        :meth:`write` or, for other names than tables, :meth:`write_scratch`. It is noted in
        ``written`` under the load; a load without rows has none.
        """
        root = f"{self.root}/{table}" if table in schemas.TABLES else f"{self.root}/_scratch/{table}"
        schema = schemas.TABLES.get(table) or T.StructType([f for f in rows.schema if f.name != "load"])
        attempt = uuid.uuid4().hex
        out = rows.select(F.col("load").cast("long"), F.lit(attempt).alias("attempt"),
                          *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        parts = ["load", "attempt"]
        if table == FACTS:
            out = out.withColumn("trans_day", F.to_date("trans_date")).withColumn("card_part", card_part())
            parts += ["trans_day", "card_part"]
        out.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(root)
        found = (self.spark.read.schema(T.StructType([*schema.fields, *(FACT_LAYOUT[c] for c in parts)]))
                 .parquet(root).where((F.col("attempt") == attempt) & F.col("load").isin(list(written))))
        for row in found.select("load").distinct().collect():
            written[row["load"]][table] = f"{root}/load={row['load']}/attempt={attempt}"
        return found.select("load", *schema.fieldNames())

    def write_scratch(self, name: str, df: DataFrame, load_id: int,
                      written: dict[str, str] | None = None) -> DataFrame:
        """Store an intermediate result of a load and return it read back.

        It lies under ``_scratch``. With ``written`` its folder is noted there under its name.
        """
        path = f"{self.root}/_scratch/{name}/load={load_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        if written is not None:
            written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def folder_of(self, table: str) -> str | None:
        """Folder of the committed version of a snapshot table; None while it is empty."""
        history = self._since_reset(table)
        return history[-1].written[table] if history else None

    def facts(self, where: Column | None = None, also: str | None = None,
              keep: tuple[str, ...] = ()) -> DataFrame:
        """Stored transactions of the partitions that ``where`` selects.

        It is a condition on ``trans_day`` and ``card_part``, which Spark applies to folders
        before it reads any file. ``also`` is a folder that no commit names yet. ``keep``
        names columns of the layout to return too, such as ``load``.
        """
        folders = [c.written[FACTS] for c in self._since_reset(FACTS)] + ([also] if also else [])
        schema = schemas.TABLES[FACTS]
        bases: dict[str, list[str]] = {}  # a branch also reads folders of the warehouse it came from
        for folder in folders:
            bases.setdefault(folder.rpartition("/load=")[0], []).append(folder)
        found = None
        for base, some in bases.items():
            rows = (self.spark.read.schema(T.StructType([*schema.fields, *FACT_LAYOUT.fields]))
                    .option("basePath", base).parquet(*some))
            rows = (rows if where is None else rows.where(where)).select(*schema.fieldNames(), *keep)
            found = rows if found is None else found.unionByName(rows)
        if found is None:
            return self.spark.createDataFrame([], T.StructType([*schema.fields, *(FACT_LAYOUT[c] for c in keep)]))
        return found

    def read_scratch(self, name: str, schema: str) -> DataFrame:
        """All that committed loads since the last reset stored under ``name``."""
        folders = [c.written[name] for c in self._since_reset(name)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read_path(self, table: str, path: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[table]).parquet(path)

    def read(self, table: str) -> DataFrame:
        """The committed contents of ``table``."""
        if table == "meta_file_load":
            return self.ledger()
        if table == FACTS:
            return self.facts()
        history = self._since_reset(table)
        if not history:
            return self.empty(table)
        if table in APPEND_TABLES:
            return self.spark.read.schema(schemas.TABLES[table]).parquet(
                *[c.written[table] for c in history])
        return self.read_path(table, history[-1].written[table])

    def ledger(self) -> DataFrame:
        """``meta_file_load``: one SUCCESS row per token loaded since the last reset."""
        rows = [(c.file_token, c.processed_dt, "SUCCESS")
                for c in self.day_loads()]
        return self.spark.createDataFrame(rows, schemas.META_FILE_LOAD)

    def loaded_tokens(self) -> set[str]:
        return {c.file_token for c in self.day_loads()}

    def day_loads(self) -> list[Commit]:
        """Commits of the days loaded since the last reset."""
        return [c for c in self._since_reset("meta_file_load") if c.kind == "day"]

    def branch(self, root: str, before_token: str | None = None) -> "Warehouse":
        """A new warehouse at ``root`` that starts from this one's committed state.

        Table folders are immutable, so the branch only copies commit records (small
        metadata rows naming absolute folders); its own loads write under ``root``
        and never touch this warehouse. With ``before_token`` the branch starts from
        the state just before that token's day load.
        """
        records = []
        for c in self.commits():
            if before_token is not None and c.kind == "day" and c.file_token == before_token:
                break
            records.append((c.load_id, c.kind, c.file_token, c.processed_dt, c.written,
                            c.cleared))
        target = Warehouse(self.spark, root)
        if records:
            (self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1)
             .write.mode("errorifexists")
             .parquet(f"{target.root}/_commits/load=0/attempt={uuid.uuid4().hex}"))
        return target

    def reset(self) -> None:
        """Empty the file-fed tables and the ledger; keep client-side tables and marks."""
        self.commit(self.next_load_id(), "reset", {}, cleared=list(RESET_TABLES))
