"""Tables kept in slots, whose contents change slot by slot and all at once.

Each commit writes new contents of some slots to a folder of its own, then a list of the
folders that now make up the table.  Readers use the newest complete list, so they never
see half a change, and a commit that fails leaves the table as it was.  A commit reads
only the slots it asks for, however long the table's history.

Replaced contents stay in their folders; a retention policy outside may remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.sinks.tables import file_system, path_exists

SLOT = "slot"
"""Column that tells to which slot a row belongs: a whole number, never NULL."""
_FOLDER = "in"


class SnapshotTable:
    """A table at ``path``; ``schema`` includes the column ``slot``.

    Commits are numbered.  A number that is committed again, as when a micro-batch is
    repeated after a failure, replaces its earlier attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def last(self, before: int | None = None) -> int | None:
        """Number of the last complete commit, or of the last one ``before``; None if none."""
        lists = f"{self.path}/lists"
        if not path_exists(self.spark, lists):
            return None
        fs, top = file_system(self.spark, lists)
        numbers = sorted((int(x.getPath().getName()) for x in fs.listStatus(top)), reverse=True)
        earlier = (n for n in numbers if before is None or n < before)
        return next((n for n in earlier if path_exists(self.spark, f"{lists}/{n}/_SUCCESS")), None)

    def folders(self, before: int | None = None) -> dict[int, str]:
        """The folder of each slot after the commit that ``last`` names."""
        number = self.last(before)
        if number is None:
            return {}
        rows = self.spark.read.schema("slot long, folder string").parquet(f"{self.path}/lists/{number}")
        return {r["slot"]: f"{self.path}/{r['folder']}" for r in rows.collect()}

    def read(self, slots: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of ``slots``."""
        folders = self.folders(before)
        chosen = folders.values() if slots is None else [folders[s] for s in sorted(set(slots)) if s in folders]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*chosen)

    def commit(self, rows: DataFrame, number: int) -> None:
        """Make ``rows`` the contents of every slot that they name; other slots stay."""
        data = f"data/{number}-{uuid.uuid4().hex[:8]}"
        rows.hint("rebalance", SLOT).withColumn(_FOLDER, F.col(SLOT)).write.partitionBy(_FOLDER).parquet(
            f"{self.path}/{data}"
        )
        fs, top = file_system(self.spark, f"{self.path}/{data}")
        names = [x.getPath().getName() for x in fs.listStatus(top) if x.isDirectory()]
        prefix = f"{_FOLDER}="
        new = {int(n.removeprefix(prefix)): f"{data}/{n}" for n in names if n.startswith(prefix)}
        old = {s: f.removeprefix(f"{self.path}/") for s, f in self.folders(before=number).items()}
        listed = self.spark.createDataFrame([*(old | new).items()], "slot long, folder string")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/{number}")
