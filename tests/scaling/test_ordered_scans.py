from collections import Counter

from pyspark.sql.functions import lit, spark_partition_id

from deskmetrics.operators.ordered import scan_in_order, total_before


def test_rows_sorted_per_task_stay_bounded_as_table_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")

    def get_max_partition_rows(num_rows: int) -> int:
        table_path = str(tmp_path / str(num_rows))
        ids_df = session.range(num_rows, numPartitions=1)
        ids_df.selectExpr("id", "id div 4 AS key").write.parquet(table_path)
        scanned_df = scan_in_order(
            session.read.parquet(table_path), ["key"], ["id"], n=total_before(lit(1))
        )
        rows = scanned_df.withColumn("task", spark_partition_id()).collect()
        assert sorted((row.id, row.n) for row in rows) == [
            (n, n % 4) for n in range(num_rows)
        ]
        return max(Counter(row.task for row in rows).values())

    base_row_count = 1000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_rows(6 * base_row_count) < 2 * get_max_partition_rows(
        base_row_count
    )
