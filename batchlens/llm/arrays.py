"""Vectorised NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maximum text bytes and rows (log2) per chunk. An oversized text gets its own chunk, unsplit.
CHUNK_BYTES = 2**20
CHUNK_ROW_BITS = 12

# Keep batches small: the JVM and Python worker hold several copies of each batch and its result.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

# The increment and the multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def make_text_udf(
    kernel: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to size-limited chunks.

    The UDF's first argument is the text column; invalid UTF-8 bytes become replacement characters.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = _chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    limit_arrow_batch_size(SparkSession.active())
    udf = F.arrow_udf(apply_in_chunks, result_type)
    return lambda text, *other_columns: udf(F.make_valid_utf8(text), *other_columns)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY, spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Pack integers into one compressed binary value to avoid per-element overhead in Spark."""
    return pa.compress(values.astype("<i8").tobytes(), "zstd", asbytes=True)


def unpack_integers(*packed: bytes) -> np.ndarray:
    """Decompress and concatenate any number of values produced by :func:`pack_integers`."""
    stream = pa.input_stream(pa.py_buffer(b"".join(packed)), compression="zstd")
    return np.frombuffer(stream.read(), "<i8")


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, so that similar inputs give uncorrelated outputs."""
    mixed = values.astype(np.uint64, copy=False) + SPLITMIX_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def uniform(bits: np.ndarray) -> np.ndarray:
    """Map the high bits of random 64-bit integers to uniform floats in the open interval (0, 1)."""
    return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given the run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`string_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of an array of non-null strings."""
    utf32 = str(string_bytes(strings)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, np.int32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def string_array(codepoints: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from code points and offsets; the inverse of :func:`code_points`."""
    data = np.frombuffer(str(codepoints, "utf-32-le").encode(), np.uint8)
    byte_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
    return binary_array(data, byte_offsets[offsets]).view(pa.large_string())


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, right-padding with zeros to ``width``."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def _chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    bounds = [0]
    while bounds[-1] < len(texts):
        num_rows = (
            np.searchsorted(offsets, offsets[bounds[-1]] + max_bytes, "right")
            - 1
            - bounds[-1]
        )
        bounds.append(bounds[-1] + int(np.clip(num_rows, 1, 2**CHUNK_ROW_BITS)))
    return (slice(*row_range) for row_range in pairwise(bounds))
