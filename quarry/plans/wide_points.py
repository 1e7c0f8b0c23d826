"""Jobs over points with many features, table ``wide_points(point_id, features, label)``.

Only points whose list has all 40 features, all of them finite, take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import thin_qr as qr
from quarry.session import new_output_dir, read_table

WIDTH = 40


def complete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points with all features, as doubles."""
    finite = F.forall("features", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return read_table(spark, data_dir, "wide_points").where((F.size("features") == WIDTH) & finite).withColumn(
        "features", F.col("features").cast("array<double>"))


def thin_qr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's row of Q, where QR is the matrix of a constant 1 and the features.

    Q and R are stored side by side in a new folder, ``q`` and ``r(row, values)``;
    Q is returned as read back from there.
    """
    row = F.concat(F.array(F.lit(1.0)), "features")
    q, r = qr.thin_qr(complete_points(spark, data_dir), "point_id", row)
    folder = new_output_dir(spark, "thin-qr")
    q.write.parquet(f"{folder}/q")
    spark.createDataFrame(qr.factor_rows(r), "row int, values array<double>").write.parquet(f"{folder}/r")
    return spark.read.parquet(f"{folder}/q")
