"""Pixel-table jobs: colour quantisation of every image by k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.clustering import recolor_images as recolor
from quarry.session import read_table

# Starting colours: the pixels at these (row, col) positions, as clusters 0, 1, 2.
START_POSITIONS = ((0, 0), (24, 32), (47, 63))


def recolor_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image reduced to three colours by k-means on its own pixels."""
    return recolor(read_table(spark, data_dir, "pixels"), START_POSITIONS)
