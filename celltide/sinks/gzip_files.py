"""Write text to explicitly named gzip files, even when the data is heavily skewed across them.

Gzip members can be concatenated, so the rows of all files are range-partitioned, sorted,
serialized and compressed in parallel across the cluster. The single task that writes a file only
concatenates its compressed members. No task holds more than one Arrow batch at a time.
"""

import gzip
import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.schemas import BINARY, LONG, extend
from celltide.storage.filesystem import Folder

COMPRESSION_LEVEL = 3


def write_gzip_files(
    df: DataFrame,
    output_dir: str,
    key_cols: list[str],
    path: Column,
    sort_col: str,
    text: Column,
    filesystem: FileSystem | None = None,
) -> None:
    """Write the ``text`` of each ``key_cols`` group to its own file, ordered by ``sort_col``.

    ``sort_col`` must be a long column. ``path`` derives the file path, relative to ``output_dir``,
    from the key columns. Each file is written atomically and overwrites any existing file with the
    same name, so task retries are safe.

    Executors write through Arrow, which ignores Spark's Hadoop configuration. For a store that
    needs a custom endpoint or credentials, pass a ``filesystem``; ``output_dir`` is then a path
    within it.
    """
    if filesystem is None:
        # Arrow expects the s3:// scheme rather than Hadoop's s3a://.
        qualified_path = Folder(df.sparkSession, output_dir).qualified()
        output_dir = quote(qualified_path, safe=":/@").replace("s3a://", "s3://", 1)

    # Both functions are nested so they are pickled by value and executors don't need this package.
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ends = np.unique(
                np.concatenate([pc.run_end_encode(batch[k]).run_ends for k in key_cols])
            )
            starts = np.append(0, ends[:-1])
            runs = pa.ListArray.from_arrays(
                np.append(0, ends), batch["text"].cast(pa.string())
            )
            members = [
                gzip.compress(run.as_buffer(), COMPRESSION_LEVEL, mtime=0)
                for run in pc.binary_join(runs, "")
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(starts) for name in key_cols},
                    "first": batch[sort_col].take(starts),
                    "last": batch[sort_col].take(ends - 1),
                    "member": members,
                }
            )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = (
            FileSystem.from_uri(output_dir)
            if filesystem is None
            else (filesystem, output_dir)
        )
        members = (row for batch in batches for row in batch.to_pylist())
        for relative_path, parts in groupby(members, itemgetter("path")):
            target_path = posixpath.join(root, relative_path)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".draft-{uuid.uuid4().hex}"
            )
            fs.create_dir(posixpath.dirname(target_path))
            stream = fs.open_output_stream(temp_path, compression=None)
            try:
                with stream:
                    for part in parts:
                        stream.write(part["member"])
                fs.move(temp_path, target_path)
            except BaseException:
                fs.delete_file(temp_path)
                raise
        yield from ()

    (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*key_cols, sort_col, "_source")
        .sortWithinPartitions(*key_cols, sort_col)
        .select(*key_cols, sort_col, text.alias("text"))
        .mapInArrow(
            compress_batches,
            extend(df.select(key_cols).schema, first=LONG, last=LONG, member=BINARY),
        )
        .withColumn("path", path)
        .repartition("path")
        .sortWithinPartitions("path", "first", "last")
        .mapInArrow(write_files, "path string")
        .write.format("noop")
        .mode("append")
        .save()
    )
