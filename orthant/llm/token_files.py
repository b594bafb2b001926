"""Write a corpus as compressed token ids and read its documents back with random access.

A token directory contains the shard files in ``shards/`` (see ``planes``) and two Parquet tables:
``documents`` stores each document's shard and offset, and ``files`` stores each shard's global
offset. ``files`` is written last, so a directory without it is incomplete and cannot be read.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orthant.llm import task_files
from orthant.llm.arrays import find_run_bounds
from orthant.llm.batches import broadcast_model, small_batches, chunk_text_batches
from orthant.llm.columns import column, text_or_empty
from orthant.llm.planes import BIT_PLANES, BYTE_PLANES, PlaneReader, PlaneWriter
from orthant.llm.prefix_sums import with_prefix_sums
from orthant.llm.tokenizing import Encoder
from orthant.plans.joins import join_lookup
from orthant.sources.filesystem import escape_glob, qualify_path
from orthant.sources.tables import write_table

_CHUNK_BYTES = 2 << 20
_BATCH_IDS = 1 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    *,
    block_ids: int = 1 << 16,
    plane_bits: int = BYTE_PLANES,
    file_ids: int = 1 << 28,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text and write the ids to a new directory at ``path``, sorted by ``id_col``.

    A null or empty text is encoded as just the end token. All rows are written, including
    duplicates. Null ids sort first, and ties are broken by a hash of the text. Other columns are
    ignored, and empty input produces a directory with no shards.

    :param block_ids: the number of token ids per block, the unit of compression and random access.
    :param plane_bits: 8 for byte planes or 1 for bit planes.
    :param file_ids: the number of token ids after which a task rolls over to a new file.
    """
    if plane_bits not in (BIT_PLANES, BYTE_PLANES) or min(block_ids, file_ids) < 1:
        raise ValueError(
            "plane_bits must be 1 or 8, and block_ids and file_ids at least 1"
        )
    output_dir = task_files.create_folder(docs.sparkSession, path)
    encoder_bc = broadcast_model(docs.sparkSession, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_text_batches(batches, _CHUNK_BYTES)
        for shard_index, chunk in enumerate(chunks):
            shard = task_files.attempt_file_name(shard_index, ".ids")
            with task_files.create(f"{output_dir}/shards/{shard}") as sink:
                writer = PlaneWriter(sink, block_ids, plane_bits)
                while chunk is not None:
                    ids, bounds = encoder_bc.value.encode(chunk["text"])
                    locations = [
                        [shard] * len(chunk),
                        writer.n_ids + bounds[:-1],
                        np.diff(bounds),
                    ]
                    writer.append(ids)
                    column_names = ["doc_id", "file", "offset", "n_tokens"]
                    yield pa.record_batch([chunk["doc_id"], *locations], column_names)
                    chunk = next(chunks, None) if writer.n_ids < file_ids else None
                writer.finish()

    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    # Salt with the source partition id so that heavily duplicated rows do not cause skew.
    texts = texts.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = ["doc_id", "content", "origin"]
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    index_df = sorted_df.mapInArrow(
        write_partition, f"doc_id {id_type}, file string, offset long, n_tokens long"
    )
    with small_batches(docs.sparkSession):
        index_df = write_table(index_df, f"{output_dir}/documents")
    files_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("n_ids"))
    write_table(
        with_prefix_sums(files_df, ["file"], {"first": F.col("n_ids")}),
        f"{output_dir}/files",
    )


def read_tokens(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read the documents in a token directory as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, readable with ``numpy.frombuffer(ids, "<u4")``. A corrupt block raises an error.

    :param where: a filter on the first three columns. Only blocks with matching documents are read.
    """
    input_dir = qualify_path(spark, path)
    files_df = spark.read.parquet(f"{escape_glob(input_dir)}/files")
    n_files = files_df.count()
    index_df = spark.read.parquet(f"{escape_glob(input_dir)}/documents")
    index_df = join_lookup(
        index_df, files_df, ["file"], "inner", at_most=n_files
    ).select(
        "doc_id",
        (F.col("first") + F.col("offset")).alias("start"),
        "n_tokens",
        "file",
        "offset",
    )
    if where is not None:
        index_df = index_df.filter(where)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        with ExitStack() as open_files:
            for batch in batches:
                bounds = find_run_bounds(
                    np.cumsum(batch["n_tokens"].to_numpy()) // _BATCH_IDS
                )
                for chunk in (
                    batch[start:stop] for start, stop in zip(bounds, bounds[1:])
                ):
                    ids = []
                    for shard, offset, count in zip(
                        *_columns_to_lists(chunk, "file", "offset", "n_tokens")
                    ):
                        if shard != current_shard:
                            open_files.close()
                            source = task_files.open_file(f"{input_dir}/shards/{shard}")
                            current_shard, reader = shard, PlaneReader(
                                open_files.enter_context(source)
                            )
                        ids.append(reader.read(offset, count).tobytes())
                    yield chunk.select([0, 1, 2]).append_column(
                        "ids", pa.array(ids, pa.binary())
                    )

    schema = index_df.drop("file", "offset").schema.toNullable().add("ids", "binary")
    sorted_df = index_df.repartitionByRange(
        max(n_files, 1), "start"
    ).sortWithinPartitions("start")
    return sorted_df.mapInArrow(read_partition, schema)


def _columns_to_lists(batch: pa.RecordBatch, *names: str) -> list[list]:
    return [batch[name].to_pylist() for name in names]
