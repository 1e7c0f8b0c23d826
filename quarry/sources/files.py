"""Folders of files: whole text files, images as pixel rows, checksum audits, and one file per row.

Each reader uses a Spark data source (``binaryFile``, ``image``, and
``text`` for compressed files), so files are spread over tasks and nothing passes through the
driver.  The writer's tasks write to the storage that the folder's address names.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Endings of the compressed files that Spark's ``text`` source unpacks.
PACKED = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")


def _storage(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path there."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(folder)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row of ``files(file_name, content)`` as a file of the new ``folder``; ``content`` is binary.

    A file gets its name once it is complete, and the folder once all files are, so a
    repeated task or a job that stops midway leaves nothing half-written in it.  An
    existing folder, a repeated name, and a name with a slash are errors.
    """
    spark = files.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if storage.exists(target):
        raise FileExistsError(folder)
    odd = files.groupBy("file_name").count().where("count > 1 OR file_name IS NULL OR contains(file_name, '/')").first()
    if odd:
        raise ValueError(f"cannot be the name of one file: {odd['file_name']!r}")
    staging = f"{folder}.{uuid.uuid4().hex}"

    def write(batches):
        system, path = _storage(staging)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                part = f"{path}/.{uuid.uuid4().hex}"
                with system.open_output_stream(part) as out:
                    out.write(content.as_buffer() or b"")
                system.move(part, f"{path}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    storage.mkdirs(spark._jvm.org.apache.hadoop.fs.Path(staging))
    files.select("file_name", "content").mapInArrow(write, "n long").agg(F.sum("n")).collect()
    if not storage.rename(spark._jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"{staging} could not be renamed to {folder}")


def _base_name(path_col) -> F.Column:
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


def _listing(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Name and size of every file in ``folder``; one call for each file only if Arrow cannot open the storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        system, root = _storage(storage.makeQualified(path).toString())
        found = system.get_file_info(pafs.FileSelector(root))
    except (pa.ArrowException, OSError):
        return ((f.getPath().getName(), f.getLen()) for f in storage.listStatus(path) if f.isFile())
    return ((f.base_name, f.size) for f in found if f.type == pafs.FileType.File)


def _empty_and_packed(spark: SparkSession, folder: str, pattern: str = "*") -> tuple[DataFrame, bool]:
    """Names of the empty files in ``folder``, which Spark's readers skip, and whether any file is compressed."""
    wanted = re.compile(spark._jvm.org.apache.hadoop.fs.GlobPattern(pattern).compiled().pattern(), re.DOTALL)
    names, packed = [], False
    for name, size in _listing(spark, folder):
        if not size and name[0] not in "._" and wanted.fullmatch(name):
            names.append((name,))
        packed = packed or name.endswith(PACKED)
    return spark.createDataFrame(names, "file_name string"), packed


def read_text_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One row per file: its base name and its whole UTF-8 content, line breaks kept.

    Compressed files are unpacked by the ``text`` source.  All others come from
    ``binaryFile``, which spends far less time on each file.
    """
    empty, packed = _empty_and_packed(spark, folder, pattern)
    df = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    texts = df.select(_base_name(F.col("path")).alias("file_name"), F.col("content").cast("string").alias("text"))
    if packed:
        df = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
        # the metadata hold names as in an address, where a space is %20 and a plus sign stands for itself
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        unpacked = df.where(_is_packed(F.col("_metadata.file_name"))).select(name, "value")
        texts = texts.where(~_is_packed(F.col("file_name"))).union(unpacked)
    return texts.union(empty.withColumn("text", F.lit("")))


def _is_packed(name: F.Column) -> F.Column:
    return reduce(or_, (name.endswith(ending) for ending in PACKED))


def _byte(data: F.Column, offset: F.Column) -> F.Column:
    """Unsigned value of the byte at zero-based ``offset`` of a binary column."""
    return F.conv(F.hex(F.substring(data, offset + 1, 1)), 16, 10).cast("int")


def read_image_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pixel of every image file: file name, row (top = 0), col, r, g, b.

    Uses Spark's ``image`` source, which decodes to row-major bytes in
    blue-green-red order, top row first.
    """
    images = spark.read.format("image").option("dropInvalid", "true").load(folder)
    img = images.select(_base_name(F.col("image.origin")).alias("file_name"),
                        F.col("image.height").alias("h"), F.col("image.width").alias("w"),
                        F.col("image.nChannels").alias("c"), F.col("image.data").alias("data"))
    idx = img.select("*", F.explode(F.sequence(F.lit(0), F.col("h") * F.col("w") - 1)).alias("i"))
    off = F.col("i") * F.col("c")
    return idx.select(
        "file_name",
        (F.col("i") / F.col("w")).cast("int").alias("row"),
        (F.col("i") % F.col("w")).cast("int").alias("col"),
        _byte(F.col("data"), off + 2).alias("r"),
        _byte(F.col("data"), off + 1).alias("g"),
        _byte(F.col("data"), off).alias("b"))


def audit_checksums(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Compare every file's MD5 with a manifest of (file_name, md5).

    status is 'ok', 'mismatch', 'unlisted' (file without entry) or 'missing'
    (entry without file); actual is the file's lower-case hex digest.
    """
    files = (spark.read.format("binaryFile").load(folder)
             .select(_base_name(F.col("path")).alias("file_name"), F.md5(F.col("content")).alias("actual")))
    files = files.union(_empty_and_packed(spark, folder)[0].withColumn("actual", F.md5(F.lit(""))))
    listed = manifest.select("file_name", F.lower(F.col("md5")).alias("expected"))
    joined = files.join(listed, "file_name", "full")
    status = (F.when(F.col("actual").isNull(), F.lit("missing"))
              .when(F.col("expected").isNull(), F.lit("unlisted"))
              .when(F.col("actual") == F.col("expected"), F.lit("ok"))
              .otherwise(F.lit("mismatch")))
    return joined.select("file_name", status.alias("status"), "actual")
