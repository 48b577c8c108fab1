"""A folder of Parquet tables written in versioned runs.

Every run writes its tables into a fresh folder ``runs/<run id>/`` and, once all
of them are written, drops a commit marker for the layer it built.  Readers
take the latest committed run, so a run stopped half way is never seen and a
rerun replaces every output without deleting anything: the previous run's
files stay where they are until an operator prunes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fletera.session import new_run_id


class NoCommittedRun(LookupError):
    """The warehouse holds no committed run of the requested layer."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def begin(self) -> "WarehouseRun":
        return WarehouseRun(self, new_run_id())

    def latest(self, layer: str) -> str:
        """Run id of the latest committed run of ``layer``."""
        try:
            markers = self.spark.read.option("recursiveFileLookup", "true").json(f"{self.root}/_commits/{layer}")
        except AnalysisException as e:
            raise NoCommittedRun(f"no committed {layer} run in {self.root}") from e
        row = markers.agg(F.max("run_id").alias("run_id")).first()
        if row is None or row["run_id"] is None:
            raise NoCommittedRun(f"no committed {layer} run in {self.root}")
        return row["run_id"]

    def marker(self, layer: str) -> dict:
        """The commit marker of the latest committed run of ``layer``."""
        run_id = self.latest(layer)
        row = (
            self.spark.read.option("recursiveFileLookup", "true")
            .json(f"{self.root}/_commits/{layer}/{run_id}")
            .first()
        )
        return row.asDict()

    def read(self, layer: str, name: str) -> DataFrame:
        return self.read_all(layer, [name])[name]

    def read_all(self, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """Tables of the latest committed run of ``layer``, which is looked up once."""
        run_dir = self.run_dir(self.latest(layer))
        return {name: self.spark.read.parquet(f"{run_dir}/{name}") for name in names}


class WarehouseRun:
    """One run: tables written here become visible at ``commit``."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.warehouse = warehouse
        self.run_id = run_id
        self.dir = warehouse.run_dir(run_id)
        self.written: list[str] = []
        # Rows counted while tables were written, by the names given to ``write``.
        self.rows: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        count: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back.

        ``count`` maps names to SQL conditions.  The write itself counts the
        rows that meet each of them and leaves the numbers in ``rows``.
        """
        seen = Observation()
        counted = df.observe(seen, *[F.expr(f"count_if({c})").alias(n) for n, c in count.items()]) if count else df
        w = counted.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        if count:
            found = seen.get
            self.rows |= {n: found[n] for n in count}
        self.written.append(name)
        return self.warehouse.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def commit(self, layer: str, manifest: str | None = None) -> None:
        """Make this run the current one for ``layer``; ``manifest`` may map tables to their parts."""
        spark = self.warehouse.spark
        marker = spark.createDataFrame(
            [(self.run_id, layer, ",".join(self.written), manifest)],
            "run_id string, layer string, tables string, manifest string",
        )
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.warehouse.root}/_commits/{layer}/{self.run_id}")
