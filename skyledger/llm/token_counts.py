"""Token counts of the documents in flat token files.

A flat file holds little-endian uint16 ids and nothing else: an end id after
each document is all that tells them apart. Blocks of a file are searched for
it independently. A prefix scan over the blocks then tells each of them how
many documents ended before it and where the last of these did.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4 << 20


def _path(folder: str, part: int) -> str:
    return f"{folder}/part-{part:06d}.u16"


def write_flat_files(encoded: DataFrame, folder: str, id_col: str = "doc_id",
                     ids_col: str = "token_ids") -> DataFrame:
    """Write packed ids (binary, little-endian uint32, below 65,536) as flat files.

    Each partition writes one file, in its own order, and nothing moves.
    Returns the id, ``part`` (the file) and ``place`` (the document's position
    in it). The rows must be read for the files to be written. A file appears
    under its name when it is complete.
    """
    id_type = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, out = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(2)[0].as_py()
            if out is None:
                files, path = fs.FileSystem.from_uri(_path(folder, part))
                files.create_dir(path.rpartition("/")[0], recursive=True)
                temporary = f"{path}.{uuid.uuid4().hex}.part"
                out = files.open_output_stream(temporary)
            for packed in batch.column(1).to_pylist():
                ids = np.frombuffer(packed or b"", "<u4")
                if len(ids) and ids.max() > 0xFFFF:
                    raise ValueError("a flat file holds ids below 65,536 only")
                out.write(ids.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array(range(place, place + batch.num_rows), pa.int64())],
                [id_col, "part", "place"])
            place += batch.num_rows
        if out is not None:
            out.close()
            files.move(temporary, path)

    return encoded.select(id_col, ids_col, F.spark_partition_id().alias("part")).mapInArrow(
        run, f"`{id_col}` {id_type}, part int, place long")


def count_tokens(parts: DataFrame, folder: str, end_id: int,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Length of each document in the flat files that ``parts`` names.

    Returns ``part``, ``place`` (from 0), ``n_tokens`` without the end id, and
    ``closed``: false for tokens at the end of a file that no end id follows.
    Two end ids in a row enclose a document without tokens. A file without
    tokens has no documents.
    """
    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                files, path = fs.FileSystem.from_uri(_path(folder, part))
                tokens = files.get_file_info(path).size // 2
                starts = list(range(0, tokens, block_tokens))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(starts), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([tokens] * len(starts), pa.int64())], ["part", "start", "total"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = fs.FileSystem.from_uri(_path(folder, row["part"]))
                with files.open_input_file(path) as file:
                    block = np.frombuffer(file.read_at(2 * block_tokens, 2 * row["start"]), "<u2")
                ends = np.flatnonzero(block == end_id) + row["start"]
                closed = np.ones(len(ends), bool)
                last = row["start"] + len(block)
                if last == row["total"] and block[-1] != end_id:
                    ends, closed = np.append(ends, last), np.append(closed, False)
                count = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * count, pa.int32()),
                     pa.array([row["start"]] * count, pa.int64()),
                     pa.array(range(count), pa.int64()), pa.array(ends, pa.int64()),
                     pa.array(closed, pa.bool_()),
                     # The end before this one, unless it lies in an earlier block.
                     pa.array([None, *ends[:-1].tolist()][:count], pa.int64())],
                    ["part", "start", "nth", "end", "closed", "previous"])

    blocks = parts.select("part").mapInArrow(sizes, "part int, start long, total long")
    ends = blocks.repartition("part", "start").mapInArrow(
        search, "part int, start long, nth long, end long, closed boolean, previous long")
    before = (Window.partitionBy("part").orderBy("start")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = (ends.groupBy("part", "start").agg(F.count("*").alias("n"), F.max("end").alias("last"))
               .select("part", "start",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                       F.coalesce(F.max("last").over(before), F.lit(-1)).alias("reached")))
    return ends.join(carried, ["part", "start"]).select(
        "part", (F.col("documents") + F.col("nth")).alias("place"),
        (F.col("end") - F.coalesce("previous", "reached") - 1).alias("n_tokens"), "closed")
