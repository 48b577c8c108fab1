"""Readers for the raw operational extract and the task-material usage table.

The extract is one wide, sparse table: each row is either a trip package line
or a maintenance material line, with the columns of the other kind null.  It is
always read with its declared schema so that no type is ever inferred and
zone-less timestamps stay zone-less.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

MONEY = T.DecimalType(18, 2)
NUMBER = T.DecimalType(18, 0)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()

# The 58 columns of the extract, in the order the source delivers them.
EXTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("CAMION_PATENTE", STR),
    ("CAMION_NRO_CHASIS", STR),
    ("CAMION_NRO_MOTOR", STR),
    ("CAMION_FECHA_ALTA", TS),
    ("MODELO_CAMION", STR),
    ("MODELO_CAPACIDAD_TANQUE", INT),
    ("MODELO_CAPACIDAD_CARGA", INT),
    ("MODELO_VELOCIDAD_MAX", INT),
    ("MARCA_CAMION_MARCA", STR),
    ("RECORRIDO_CIUDAD_ORIGEN", STR),
    ("RECORRIDO_CIUDAD_DESTINO", STR),
    ("RECORRIDO_PRECIO", MONEY),
    ("RECORRIDO_KM", INT),
    ("CHOFER_NRO_LEGAJO", LONG),
    ("CHOFER_NOMBRE", STR),
    ("CHOFER_APELLIDO", STR),
    ("CHOFER_DNI", NUMBER),
    ("CHOFER_DIRECCION", STR),
    ("CHOFER_TELEFONO", INT),
    ("CHOFER_MAIL", STR),
    ("CHOFER_FECHA_NAC", TS),
    ("CHOFER_COSTO_HORA", MONEY),
    ("VIAJE_FECHA_INICIO", TS),
    ("VIAJE_FECHA_FIN", TS),
    ("VIAJE_CONSUMO_COMBUSTIBLE", INT),
    ("PAQUETE_DESCRIPCION", STR),
    ("PAQUETE_PESO_MAX", MONEY),
    ("PAQUETE_ALTO_MAX", MONEY),
    ("PAQUETE_ANCHO_MAX", MONEY),
    ("PAQUETE_LARGO_MAX", MONEY),
    ("PAQUETE_PRECIO", MONEY),
    ("PAQUETE_CANTIDAD", INT),
    ("TALLER_NOMBRE", STR),
    ("TALLER_DIRECCION", STR),
    ("TALLER_CIUDAD", STR),
    ("TALLER_MAIL", STR),
    ("TALLER_TELEFONO", NUMBER),
    ("ORDEN_TRABAJO_FECHA", TS),
    ("ORDEN_TRABAJO_ESTADO", STR),
    ("TAREA_CODIGO", LONG),
    ("TAREA_DESCRIPCION", STR),
    ("TAREA_TIEMPO_ESTIMADO", INT),
    ("TIPO_TAREA", STR),
    ("TAREA_FECHA_INICIO_PLANIFICADO", TS),
    ("TAREA_FECHA_INICIO", TS),
    ("TAREA_FECHA_FIN", TS),
    ("MECANICO_NRO_LEGAJO", LONG),
    ("MECANICO_NOMBRE", STR),
    ("MECANICO_APELLIDO", STR),
    ("MECANICO_DNI", NUMBER),
    ("MECANICO_DIRECCION", STR),
    ("MECANICO_TELEFONO", INT),
    ("MECANICO_MAIL", STR),
    ("MECANICO_FECHA_NAC", TS),
    ("MECANICO_COSTO_HORA", MONEY),
    ("MATERIAL_COD", STR),
    ("MATERIAL_DESCRIPCION", STR),
    ("MATERIAL_PRECIO", MONEY),
]

EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_COLUMNS])
EXTRACT_NAMES = [n for n, _ in EXTRACT_COLUMNS]

USAGE_SCHEMA = T.StructType(
    [
        T.StructField("task_code", LONG, True),
        T.StructField("material_code", STR, True),
        T.StructField("quantity", INT, True),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("task_code", LONG, True),
        T.StructField("material_code", STR, True),
        T.StructField("valid_from", TS, True),
        T.StructField("quantity", INT, True),
    ]
)

PLANNED_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", LONG, True),
        T.StructField("planned_start", TS, True),
        T.StructField("origin_city", STR, True),
        T.StructField("destination_city", STR, True),
    ]
)

ENTRIES_SCHEMA = T.StructType(
    [T.StructField("entry_id", LONG, True), *[T.StructField(c, STR, True) for c in ("name", "address", "city")]]
)

EXTRACT_FILE = "fleet_extract.parquet"
LATE_EXTRACT_FILE = "fleet_extract_late.parquet"
USAGE_FILE = "task_material_usage.parquet"
HISTORY_FILE = "task_material_history.parquet"
PLANNED_FILE = "planned_trips.parquet"
ENTRIES_FILE = "workshop_entries.parquet"

# Footers that the session reads itself, each in a small job; of more files, tasks read this many each.
FOOTERS_AT_ONCE = 32


class ExtractSchemaError(ValueError):
    """A stored extract lacks a declared column or stores it with another type."""


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    # Integer widening is lossless; everything else must match exactly.
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ShortType, T.ByteType)):
        return True
    return False


def check_stored_schema(stored: T.StructType, declared: T.StructType) -> None:
    """Raise ExtractSchemaError naming the first declared column the files cannot supply."""
    by_name = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise ExtractSchemaError(f"column {field.name} is missing from the stored extract")
        if not _readable_as(by_name[field.name], field.dataType):
            raise ExtractSchemaError(
                f"column {field.name} is stored as {by_name[field.name].simpleString()}, "
                f"not readable as {field.dataType.simpleString()}"
            )


def _plainly_supplies(file: str, declared: T.StructType) -> bool:
    """Whether the footer of ``file`` shows every declared column with a readable type.

    False also where this can't be told: a store that Arrow doesn't open, or
    timestamps in nanoseconds, which Spark reads by rules of its own.
    """
    try:
        store, path = fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as opened:
            stored = pq.read_schema(opened)
    except (OSError, ValueError, NotImplementedError):
        return False
    for column in declared.fields:
        if stored.get_field_index(column.name) < 0:  # absent, or there twice
            return False
        kind = stored.field(column.name).type
        if pa.types.is_timestamp(kind) and kind.unit == "ns":
            return False
        try:
            if not _readable_as(from_arrow_type(kind, prefer_timestamp_ntz=True), column.dataType):
                return False
        except TypeError:  # a type that Spark lacks
            return False
    return True


def _doubtful(spark: SparkSession, files: list[str], declared: T.StructType) -> list[str]:
    """The files that don't plainly supply the declared columns, found by one job."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[not _plainly_supplies(f, declared) for f in batch["file"]]]

    listed = spark.createDataFrame([(f,) for f in files], "file string")
    dealt = listed.repartition(-(-len(files) // FOOTERS_AT_ONCE))
    return [r["file"] for r in dealt.mapInPandas(find, "file string").collect()]


def check_files(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Raise ExtractSchemaError if any file cannot supply the declared columns.

    ``files`` are addresses as Spark reports them.  Tasks of one job read the
    footers of many files; those left in doubt, and a few files at most
    otherwise, are judged by the schema that Spark itself finds in them.
    """
    if len(files) > FOOTERS_AT_ONCE:
        files = _doubtful(spark, files, declared)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for stored in pool.map(lambda f: spark.read.parquet(unquote(f)).schema, files):
            check_stored_schema(stored, declared)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files with a declared schema after checking that each of them can supply it.

    Only the Parquet footers are read for the check; the data is then scanned
    with the declared schema, so column pruning and filter pushdown still apply.
    """
    found = spark.read.schema(schema).parquet(path)
    check_files(spark, found.inputFiles() or [path], schema)
    return found


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The raw extract at ``path`` (a Parquet file or folder), rows unchanged."""
    return read_declared(spark, path, EXTRACT_SCHEMA)


def read_usage(spark: SparkSession, path: str) -> DataFrame:
    """The (task code, material code, quantity) usage table at ``path``."""
    return read_declared(spark, path, USAGE_SCHEMA)


def extract_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{EXTRACT_FILE}"


def late_extract_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{LATE_EXTRACT_FILE}"


def usage_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{USAGE_FILE}"


def read_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities of materials that tasks use, with the time from which each applies."""
    return read_declared(spark, f"{data_dir.rstrip('/')}/{HISTORY_FILE}", HISTORY_SCHEMA)


def read_planned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked trips without a price."""
    return read_declared(spark, f"{data_dir.rstrip('/')}/{PLANNED_FILE}", PLANNED_SCHEMA)


def read_workshop_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workshops as they were typed in."""
    return read_declared(spark, f"{data_dir.rstrip('/')}/{ENTRIES_FILE}", ENTRIES_SCHEMA)
