import tempfile

import pytest
from pyspark.sql import functions as F

from fletera.sources import extract
from fletera.sources.extract import EXTRACT_NAMES, EXTRACT_SCHEMA, ExtractSchemaError, read_extract


def _write(spark, df) -> str:
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fleet_extract.parquet"
    df.write.parquet(path)
    return path


def _one_row(spark):
    row = tuple("x" if f.dataType.simpleString() == "string" else None for f in EXTRACT_SCHEMA.fields)
    return spark.createDataFrame([row], EXTRACT_SCHEMA)


def test_reads_declared_types_unchanged(spark):
    path = _write(spark, _one_row(spark))
    df = read_extract(spark, path)
    assert df.schema == EXTRACT_SCHEMA
    assert df.count() == 1


def test_missing_column_fails_naming_it(spark):
    path = _write(spark, _one_row(spark).drop("TAREA_CODIGO"))
    with pytest.raises(ExtractSchemaError, match="TAREA_CODIGO"):
        read_extract(spark, path)


def test_mistyped_column_fails_naming_it(spark):
    df = _one_row(spark).withColumn("RECORRIDO_KM", F.lit("cien"))
    path = _write(spark, df.select(*EXTRACT_NAMES))
    with pytest.raises(ExtractSchemaError, match="RECORRIDO_KM"):
        read_extract(spark, path)


def test_one_incomplete_file_among_good_ones_fails_naming_the_column(spark):
    path = _write(spark, _one_row(spark))
    _one_row(spark).drop("VIAJE_FECHA_FIN").write.mode("append").parquet(path)
    with pytest.raises(ExtractSchemaError, match="VIAJE_FECHA_FIN"):
        read_extract(spark, path)


def test_many_files_are_checked_by_one_job(spark):
    path = tempfile.mkdtemp(prefix="run of many-", dir="/tmp") + "/fleet_extract.parquet"
    one = _one_row(spark)
    rows = spark.createDataFrame([one.first()] * 40, EXTRACT_SCHEMA)
    rows.repartition(40).write.option("maxRecordsPerFile", 1).parquet(path)
    files = spark.read.schema(EXTRACT_SCHEMA).parquet(path).inputFiles()
    assert len(files) > extract.FOOTERS_AT_ONCE
    assert extract._doubtful(spark, files, EXTRACT_SCHEMA) == []
    assert read_extract(spark, path).count() == 40
    one.drop("VIAJE_FECHA_FIN").write.mode("append").parquet(path)
    with pytest.raises(ExtractSchemaError, match="VIAJE_FECHA_FIN"):
        read_extract(spark, path)


def test_files_that_footers_leave_in_doubt_are_judged_by_spark(spark):
    path = _write(spark, _one_row(spark))
    files = spark.read.parquet(path).inputFiles()
    assert extract._plainly_supplies(files[0], EXTRACT_SCHEMA)
    assert not extract._plainly_supplies("nostore://a/b.parquet", EXTRACT_SCHEMA)
    narrow = _write(spark, _one_row(spark).withColumn("TAREA_CODIGO", F.lit(7)))
    assert extract._plainly_supplies(spark.read.parquet(narrow).inputFiles()[0], EXTRACT_SCHEMA)
    text = _write(spark, _one_row(spark).withColumn("TAREA_CODIGO", F.lit("7")))
    assert not extract._plainly_supplies(spark.read.parquet(text).inputFiles()[0], EXTRACT_SCHEMA)
