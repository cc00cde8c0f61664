"""Read directories of raw files as rows of ``file_path``, ``arrived_at`` and ``file_text``.

The parsers take these rows instead of paths, so they work the same way on a landing directory, a
file stream, or many small files that have been packed into one table.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltide.functions.clock import from_instant
from celltide.storage.filesystem import Folder


def read_text_files(
    spark: SparkSession,
    input_dir: str,
    pattern: str = "*",
    *,
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Recursively read files matching ``pattern``, one row per file, decompressing gzip files.

    ``file_path`` is relative to ``input_dir``. ``options`` are passed to Spark's text reader.
    """
    reader = spark.readStream if streaming else spark.read
    default_options = {
        "wholetext": "true",
        "recursiveFileLookup": "true",
        "pathGlobFilter": pattern,
    }
    # By default, streams skip files over a week older than the newest, which can drop late copies.
    default_options["maxFileAge"] = "36500d"
    raw_df = (
        reader.format("text").options(**{**default_options, **options}).load(input_dir)
    )
    encoded_path = F.parse_url(F.col("_metadata.file_path"), F.lit("PATH"))
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return raw_df.select(
        F.substr(path, F.lit(len(Folder(spark, input_dir).absolute_path()) + 2)).alias(
            "file_path"
        ),
        from_instant("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("file_text"),
    )


def filter_by_folders(files_df: DataFrame, *folders: str) -> DataFrame:
    """Return the files under any of the given top-level directories."""
    return files_df.filter(
        reduce(or_, (F.col("file_path").startswith(f"{f}/") for f in folders))
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read well-formed CSV files with headers. Without a schema, Spark infers one in an extra pass.

    An empty field is read as null, while a quoted empty field is read as an empty string.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        nullValue="\0",
    )
