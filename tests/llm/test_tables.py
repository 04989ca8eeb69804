"""Work tables: rows of many MB must not pile up in the task that reads or writes them."""

from pyspark.sql import functions as F

from natscope.llm.tables import LARGE_ROWS, stored


def test_large_rows_are_written_in_small_row_groups(spark):
    rows = spark.range(0, 40, 1, 1).select("id", F.expr("repeat(uuid(), 6000)").cast("binary").alias("data"))
    kept = stored(rows, "large-rows", large_rows=True)
    assert kept.count() == 40 and kept.agg(F.sum(F.length("data"))).first()[0] == 40 * 6000 * 36
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(kept.inputFiles()[0]), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
    try:
        counts = [group.getRowCount() for group in reader.getFooter().getBlocks()]
    finally:
        reader.close()
    assert counts == [LARGE_ROWS] * 10
