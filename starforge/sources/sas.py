"""Decode SAS data files into a typed DataFrame. This is the only module that processes records in Python."""

from __future__ import annotations

import io
import struct
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.schemas import TEXT, schema_of

CHUNK_BYTES = 16 << 20

# XPORT version 5 layout: 80-byte cards, with markers at the start of the header and data sections.
_CARD_BYTES = 80
_LIBRARY_HEADER = b"HEADER RECORD*******LIBRARY HEADER RECORD"
_OBS_HEADER = b"HEADER RECORD*******OBS     HEADER RECORD"
_NAMESTR_SIZE_SLICE = slice(314, 318)
_VARIABLE_COUNT_SLICE = slice(614, 618)
_NAMESTR_OFFSET = 640
_NAMESTR_FORMAT = ">H2xH2x8s68xI"
_MISSING_VALUE_MARKERS = b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_transport_files(
    files: DataFrame,
    schema: StructType,
    encoding: str = "latin-1",
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Decode SAS transport (XPORT version 5) files from rows of ``source_file`` and binary ``content``.

    Returns ``source_file``, the double and string columns of ``schema``, and ``error``. An unreadable
    file produces one row with only its name and the error. Records are fixed-width, so files larger
    than ``piece_bytes`` are split into chunks and decoded in parallel.
    """
    file_size = (
        F.col("length") if "length" in files.columns else F.octet_length("content")
    )
    small_files = files.where(file_size <= piece_bytes).select("source_file", "content")
    large_files = files.where(file_size > piece_bytes).select("source_file", "content")
    chunks = large_files.mapInArrow(
        partial(_split_xport_files, piece_bytes), large_files.schema
    ).hint("rebalance")
    return _decode(small_files.unionByName(chunks), _decode_xport, schema, encoding)


def decode_sas7bdat_files(
    files: DataFrame, schema: StructType, encoding: str = "latin-1"
) -> DataFrame:
    """Decode ``.sas7bdat`` files in chunks using pandas. See :func:`decode_transport_files` for the columns.

    A truncated file produces its complete chunks followed by an error row.
    """
    return _decode(
        files.select("source_file", "content"), _decode_sas7bdat, schema, encoding
    )


def _decode(
    files: DataFrame, decoder: Callable, schema: StructType, encoding: str
) -> DataFrame:
    output_schema = schema_of(schema_of(source_file=TEXT), schema, error=TEXT)
    return files.mapInArrow(
        partial(decoder, to_arrow_schema(output_schema), encoding), output_schema
    )


class _Variable(NamedTuple):
    name: str
    is_number: bool
    start: int
    end: int


class _XportFile(NamedTuple):
    header: bytes
    variables: tuple[_Variable, ...]
    records: np.ndarray


def _iter_files(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    return ((path.as_py(), content.as_py()) for path, content in zip(*batch.columns))


def _to_record_batch(schema: pa.Schema, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    num_rows = len(columns["source_file"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows)).cast(field.type)
            for field in schema
        ],
        schema,
    )


def _error_batch(schema: pa.Schema, path: str, error: Exception) -> pa.RecordBatch:
    return _to_record_batch(
        schema,
        {
            "source_file": pa.array([path]),
            "error": pa.array([str(error) or "damaged file"]),
        },
    )


def _parse_xport(content: bytes) -> _XportFile:
    """Parse a file into its header, variables and records (one row of bytes each). Raises ValueError if malformed."""
    if not content.startswith(_LIBRARY_HEADER):
        raise ValueError("not a version 5 transport file")
    if len(content) < _NAMESTR_OFFSET:
        raise ValueError("incomplete header")
    namestr_size = int(content[_NAMESTR_SIZE_SLICE])
    num_variables = int(content[_VARIABLE_COUNT_SLICE])
    if namestr_size not in (136, 140) or num_variables < 1:
        raise ValueError("damaged header")
    namestr_offsets = range(
        _NAMESTR_OFFSET, _NAMESTR_OFFSET + namestr_size * num_variables, namestr_size
    )
    data_start = (
        namestr_offsets.stop + -namestr_offsets.stop % _CARD_BYTES + _CARD_BYTES
    )
    if len(content) < data_start or not content.startswith(
        _OBS_HEADER, data_start - _CARD_BYTES
    ):
        raise ValueError("incomplete header")

    variables = []
    for offset in namestr_offsets:
        type_code, length, name, start = struct.unpack_from(
            _NAMESTR_FORMAT, content, offset
        )
        if length == 0 or (type_code == 1 and length > 8):
            raise ValueError("damaged variable description")
        variables.append(
            _Variable(
                name.decode("latin-1").strip().lower(),
                type_code == 1,
                start,
                start + length,
            )
        )

    width = max(variable.end for variable in variables)
    data_end = len(content) - (len(content) - data_start) % width
    # Trim the last card's space padding, which could otherwise be mistaken for short records.
    while (
        data_end > data_start
        and len(content) - (data_end - width) < _CARD_BYTES
        and not content[data_end - width : data_end].strip(b" ")
    ):
        data_end -= width
    records = np.frombuffer(content, np.uint8)[data_start:data_end].reshape(-1, width)
    return _XportFile(content[:data_start], tuple(variables), records)


def _split_xport_files(
    piece_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each file into chunks with the same header. Unreadable files pass through for the decoder to report."""
    for batch in batches:
        for index, (path, content) in enumerate(_iter_files(batch)):
            try:
                header, _, records = _parse_xport(content)
            except ValueError:
                yield batch.slice(index, 1)
                continue
            rows_per_chunk = max(piece_bytes // records.shape[1], 1)
            for start in range(0, len(records), rows_per_chunk):
                yield pa.record_batch(
                    [
                        [path],
                        [header + records[start : start + rows_per_chunk].tobytes()],
                    ],
                    batch.schema,
                )


def _decode_xport(
    schema: pa.Schema, encoding: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch's files by record layout and decode each group column by column."""
    requested_fields = {field.name.lower(): field for field in list(schema)[1:-1]}
    for batch in batches:
        files_by_layout = defaultdict(list)
        for path, content in _iter_files(batch):
            try:
                _, variables, records = _parse_xport(content)
                for name, is_number, _, _ in variables:
                    if name in requested_fields and is_number != pa.types.is_floating(
                        requested_fields[name].type
                    ):
                        raise ValueError(f"column {name} has another type")
            except ValueError as error:
                yield _error_batch(schema, path, error)
            else:
                files_by_layout[variables].append((path, records))

        for variables, layout_files in files_by_layout.items():
            paths, record_arrays = zip(*layout_files)
            records = np.concatenate(record_arrays)
            columns = {
                "source_file": pa.array(paths).take(
                    np.repeat(range(len(record_arrays)), list(map(len, record_arrays)))
                )
            }
            for name, is_number, start, end in variables:
                if name in requested_fields:
                    column_bytes = records[:, start:end]
                    columns[requested_fields[name].name] = (
                        _decode_ibm_floats(column_bytes)
                        if is_number
                        else _decode_strings(column_bytes, encoding)
                    )
            yield _to_record_batch(schema, columns)


def _decode_ibm_floats(column_bytes: np.ndarray) -> pa.Array:
    """Decode IBM floats: a sign bit, an excess-64 base-16 exponent and a fraction of up to 56 bits."""
    bits = (
        np.pad(column_bytes, ((0, 0), (0, 8 - column_bytes.shape[1])))
        .view(">u8")
        .ravel()
    )
    first_byte = column_bytes[:, 0].astype(np.int32)
    fraction = bits % (1 << 56)
    magnitude = np.ldexp(fraction.astype(np.float64), 4 * (first_byte % 128 - 64) - 56)
    is_missing = (fraction == 0) & np.isin(first_byte, list(_MISSING_VALUE_MARKERS))
    return pa.array(
        np.where((first_byte >= 128) & (fraction > 0), -magnitude, magnitude),
        mask=is_missing,
    )


def _decode_strings(column_bytes: np.ndarray, encoding: str) -> pa.Array:
    """Decode space-padded strings, using dictionary encoding to decode each distinct value only once."""
    num_rows, width = column_bytes.shape
    encoded = pa.Array.from_buffers(
        pa.binary(width), num_rows, [None, pa.py_buffer(column_bytes.tobytes())]
    ).dictionary_encode()
    values = [
        raw.decode(encoding, "replace").rstrip(" ") or None
        for raw in encoded.dictionary.to_pylist()
    ]
    return pa.array(values, pa.string()).take(encoded.indices)


def _decode_sas7bdat(
    schema: pa.Schema, encoding: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requested_names = {name.lower(): name for name in schema.names[1:-1]}
    for batch in batches:
        for path, content in _iter_files(batch):
            try:
                reader = SAS7BDATReader(
                    io.BytesIO(content),
                    convert_dates=False,
                    chunksize=100_000,
                    encoding=encoding,
                )
                for chunk in reader:
                    columns = {
                        requested_names[name.lower()]: pa.array(chunk[name])
                        for name in chunk
                        if name.lower() in requested_names
                    }
                    yield _to_record_batch(
                        schema, {"source_file": pa.repeat(path, len(chunk)), **columns}
                    )
            except (ValueError, AssertionError) as error:
                yield _error_batch(schema, path, error)
