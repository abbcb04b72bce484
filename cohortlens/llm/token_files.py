"""Token counts per document of flat token files.

Such a file holds nothing but token ids of a fixed width, with a separator id
after each document and no index. It is cut into blocks that are scanned in
parallel for separators. A block does not know how many documents lie before
it, nor where its first one began: a prefix scan over the blocks' separator
counts numbers the documents, and parts with the same number are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import running_totals
from ..session import checkpoint_root

PARTS = "file string, block bigint, part bigint, n_tokens bigint"


def count_tokens(spark: SparkSession, paths: str | list[str], separator: int, width: int = 2, block_tokens: int = 1 << 22) -> DataFrame:
    """(file, document, n_tokens) for every document of the files, numbered from 0 in each file.

    Ids are unsigned little-endian integers of `width` bytes; separators do not
    count as tokens. Two separators in a row have an empty document between
    them. Tokens after the last separator are a document, no tokens there are
    none, so an empty file has no rows. A file whose size is no multiple of the
    width is refused. Files must be reachable from every executor.
    """
    if width not in (1, 2, 4, 8):
        raise ValueError("width must be 1, 2, 4 or 8 bytes")
    checkpoint_root(spark)
    files = spark.read.format("binaryFile").load(paths).select(F.col("path").alias("file"), "length")
    broken = files.where(F.col("length") % width != 0).select("file").first()
    if broken:
        raise ValueError(f"{broken.file} does not hold whole ids of {width} bytes")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = (files.where("length > 0")
              .select("file", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(width * block_tokens))).alias("start"))
              .repartition(tasks))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(column.to_pylist() for column in batch.columns)):
                system, path = FileSystem.from_uri(file)
                with system.open_input_file(path) as stream:
                    ids = np.frombuffer(stream.read_at(width * block_tokens, start), f"<u{width}")
                edges = np.concatenate([[-1], np.flatnonzero(ids == separator), [len(ids)]])
                parts = np.diff(edges) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(parts)), pa.array(np.full(len(parts), start // (width * block_tokens))),
                     pa.array(np.arange(len(parts))), pa.array(parts)], ["file", "block", "part", "n_tokens"])

    parts = blocks.mapInArrow(scan, PARTS).checkpoint()
    counts = parts.groupBy("file", "block").agg(F.max("part").alias("separators"))
    numbered = running_totals(counts, ["file"], ["block"], {"separators": "separators"})
    placed = parts.join(numbered.select("file", "block", "separators_before", "separators_total"), ["file", "block"])
    return (placed.groupBy("file", (F.col("separators_before") + F.col("part")).alias("document"))
            .agg(F.sum("n_tokens").alias("n_tokens"), F.first("separators_total").alias("total"))
            .where("document < total or n_tokens > 0").drop("total"))
