"""Binary file I/O through Spark, compatible with any file system that Spark supports."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index


def write_records(records: DataFrame, output_dir: str, last_byte: str) -> None:
    """Write ``file, position, record`` rows to a new directory, one file per ``file`` value.

    All rows for a file must be in the same partition. Records are concatenated in ``position``
    order with no delimiter, and each must end in ``last_byte``: Spark's text writer passes bytes
    through unchanged and writes that final byte as the line separator. Its commit protocol ensures
    that failed or retried tasks leave no partial or duplicate output.
    """
    body = expr("substring(record, 1, length(record) - 1)").cast("string")
    sorted_records = records.sortWithinPartitions("file", "position").select(
        "file", body.alias("value")
    )
    writer = sorted_records.write.partitionBy("file").option("maxRecordsPerFile", 0)
    writer.text(output_dir, compression="none", lineSep=last_byte)

    spark = records.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for part_file in fs.globStatus(hadoop_path(output_dir, "file=*/part-*")):
        partition_dir = part_file.getPath().getParent()
        target = hadoop_path(
            f"{output_dir}/{unquote(partition_dir.getName().removeprefix('file='))}"
        )
        if fs.exists(target) or not fs.rename(part_file.getPath(), target):
            raise OSError(f"Could not move {part_file.getPath()} to {target}")
        fs.delete(partition_dir, False)


def read_files(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Read the files in a directory that match a glob pattern as ``file, content`` rows.

    Each file is loaded whole by a single task, so it must be well under 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")
