"""Token ids as compressed binary files.

A file holds the ids of many documents one after another, in blocks of a
fixed number of values. A block stores its minimum and the distance of each
value from it, packed at the width that most values need; the few wider ones
keep their low bits in place and their high bits in an exception list. An
index at the end of the file tells where each block begins, so a reader can
fetch any range of values alone.

Layout, all numbers little-endian:

* blocks: uint32 minimum, uint8 width, uint8 exception width (0, 1, 2 or 4
  bytes), uint16 number of exceptions, packed values, exception places
  (uint16), exception high bits
* index: uint64 start of each block, and one for the end of the last
* document ends: uint64 number of values before the end of each document
* footer: uint64 values, uint64 blocks, uint64 documents, 8 bytes of magic
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_VALUES = 4096
# The packed width covers at least this share of a block's values.
PACKED_SHARE = 0.98
MAGIC = b"PFORIDS1"
_HEAD = struct.Struct("<IBBH")
_FOOT = struct.Struct("<QQQ8s")


def pack_block(values: np.ndarray) -> bytes:
    """One block of at most ``BLOCK_VALUES`` uint32 values."""
    low = int(values.min())
    rest = values - np.uint32(low)
    width = int(np.quantile(rest, PACKED_SHARE, method="higher")).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    packed = np.packbits(bits.ravel(), bitorder="little").tobytes()
    size, high = 0, b""
    if len(places):
        top = rest[places] >> np.uint32(width)
        size = next(s for s in (1, 2, 4) if int(top.max()) < 1 << 8 * s)
        high = places.astype("<u2").tobytes() + top.astype(f"<u{size}").tobytes()
    return _HEAD.pack(low, width, size, len(places)) + packed + high


def unpack_block(block: bytes, count: int) -> np.ndarray:
    low, width, size, exceptions = _HEAD.unpack_from(block)
    end = _HEAD.size + (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(block, np.uint8, end - _HEAD.size, _HEAD.size),
                         count=count * width, bitorder="little").reshape(count, width)
    # Widen each value's bits to whole bytes, which numpy can read as numbers.
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :width] = bits
    values = np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()
    if exceptions:
        places = np.frombuffer(block, "<u2", exceptions, end)
        top = np.frombuffer(block, f"<u{size}", exceptions, end + 2 * exceptions)
        values[places] |= top.astype(np.uint32) << np.uint32(width)
    return values + np.uint32(low)


class TokenFileWriter:
    """Writes documents to one file; it appears under its name when complete.

    A task that runs twice writes the same values under another temporary
    name, and the last one to finish takes the place of the first.
    """

    def __init__(self, path: str):
        self._fs, self._path = fs.FileSystem.from_uri(path)
        self._temporary = f"{self._path}.{uuid.uuid4().hex}.part"
        self._fs.create_dir(self._path.rpartition("/")[0], recursive=True)
        self._out = self._fs.open_output_stream(self._temporary)
        self._held: list[np.ndarray] = []
        self._held_values = self._values = 0
        self._starts, self._ends = [0], []

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._held_values += len(ids)
        self._values += len(ids)
        self._ends.append(self._values)
        if self._held_values >= 64 * BLOCK_VALUES:
            self._write_blocks(whole_only=True)

    def _write_blocks(self, whole_only: bool) -> None:
        values = np.concatenate([np.zeros(0, np.uint32), *self._held])
        stop = len(values) - len(values) % BLOCK_VALUES if whole_only else len(values)
        for at in range(0, stop, BLOCK_VALUES):
            block = pack_block(values[at:min(at + BLOCK_VALUES, stop)])
            self._out.write(block)
            self._starts.append(self._starts[-1] + len(block))
        self._held, self._held_values = [values[stop:]], len(values) - stop

    def close(self) -> None:
        self._write_blocks(whole_only=False)
        self._out.write(np.array(self._starts + self._ends, "<u8").tobytes())
        self._out.write(_FOOT.pack(self._values, len(self._starts) - 1, len(self._ends), MAGIC))
        self._out.close()
        self._fs.move(self._temporary, self._path)


class TokenFileReader:
    """Reads any range of values, or whole documents, of one file."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self._file = files.open_input_file(name)
        size = self._file.size()
        self.values, blocks, documents, magic = _FOOT.unpack(
            self._file.read_at(_FOOT.size, size - _FOOT.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        index = np.frombuffer(self._file.read_at(
            8 * (blocks + 1 + documents), size - _FOOT.size - 8 * (blocks + 1 + documents)), "<u8")
        self._starts = index[:blocks + 1].astype(np.int64)
        self.ends = index[blocks + 1:].astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Values start .. stop - 1, from the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_VALUES, (stop - 1) // BLOCK_VALUES
        origin = int(self._starts[first])
        data = self._file.read_at(int(self._starts[last + 1]) - origin, origin)
        parts = [unpack_block(data[int(self._starts[b]) - origin:int(self._starts[b + 1]) - origin],
                              min(BLOCK_VALUES, self.values - b * BLOCK_VALUES))
                 for b in range(first, last + 1)]
        return np.concatenate(parts)[start - first * BLOCK_VALUES:stop - first * BLOCK_VALUES]

    def documents(self, values_per_read: int = 1 << 20) -> Iterator[np.ndarray]:
        """The documents in order, read about ``values_per_read`` values at a time."""
        at = begin = 0
        while at < len(self.ends):
            upto = max(at + 1, int(np.searchsorted(self.ends, begin + values_per_read, "right")))
            values = self.read(begin, int(self.ends[upto - 1]))
            for end in self.ends[at:upto].tolist():
                yield values[:end - begin]
                values, begin = values[end - begin:], end
            at = upto


def write_token_files(encoded: DataFrame, folder: str, id_col: str = "doc_id",
                      ids_col: str = "token_ids") -> DataFrame:
    """Write packed ids (binary, little-endian uint32) as one file per partition.

    Documents keep the order of ``encoded``. Returns one row per document: its
    id, ``part`` (the partition's number, which names the file), ``place`` (its
    position in the file) and ``n_tokens``. A null is a document without
    tokens. The rows must be read for the files to be written; partitions
    without documents write no file. ``folder`` must be shared by all
    executors.
    """
    id_type = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, place = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(2)[0].as_py()
            writer = writer or TokenFileWriter(part_path(folder, part))
            sizes = []
            for packed in batch.column(1).to_pylist():
                ids = np.frombuffer(packed or b"", "<u4")
                writer.add(ids)
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array(range(place, place + len(sizes)), pa.int64()),
                 pa.array(sizes, pa.int64())], [id_col, "part", "place", "n_tokens"])
            place += len(sizes)
        if writer:
            writer.close()

    return encoded.select(id_col, ids_col, F.spark_partition_id().alias("part")).mapInArrow(
        run, f"`{id_col}` {id_type}, part int, place long, n_tokens long")


def part_path(folder: str, part: int) -> str:
    return f"{folder}/part-{part:06d}.ids"


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Read the documents of the files that ``parts`` (column ``part``) names.

    Returns ``part``, ``place``, ``start`` (values before the document in its
    file) and ``token_ids`` (binary, little-endian uint32). Each file is read by one task, a bounded range of values at a time.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                place, start, ids, held = 0, 0, [], 0
                for document in TokenFileReader(part_path(folder, part)).documents():
                    ids.append(document.tobytes())
                    held += len(document)
                    if held >= 1 << 20:
                        yield _read_batch(part, place, start, ids)
                        place, start, ids, held = place + len(ids), start + held, [], 0
                if ids:
                    yield _read_batch(part, place, start, ids)

    return parts.select("part").mapInArrow(
        run, "part int, place long, start long, token_ids binary")


def _read_batch(part: int, place: int, start: int, ids: list[bytes]) -> pa.RecordBatch:
    sizes = np.array([0, *(len(packed) // 4 for packed in ids[:-1])], np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(ids), pa.int32()),
         pa.array(range(place, place + len(ids)), pa.int64()),
         pa.array(start + np.cumsum(sizes)), pa.array(ids, pa.binary())],
        ["part", "place", "start", "token_ids"])
