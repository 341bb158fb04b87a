"""Build small SAS files independently of the library's readers."""

import math
import struct

from pandas.io.sas.sas_constants import magic


def _build_header_record(record_type, numeric_fields="0" * 30):
    return f"HEADER RECORD*******{record_type:<8}HEADER RECORD!!!!!!!{numeric_fields}  ".encode()


def _build_descriptor_records(name, record_type):
    return f"SAS     {name:<8}{record_type:<48}{'01JAN17:00:00:00' * 2}".encode().ljust(
        160
    )


def _pad_to_record_boundary(data):
    return data + b" " * (-len(data) % 80)


def _encode_ibm_float(value):
    if value is None or math.isnan(value):
        return b"." + bytes(7)
    if value == 0:
        return bytes(8)
    fraction, exponent = abs(value), 64
    while fraction >= 1:
        fraction, exponent = fraction / 16, exponent + 1
    while fraction < 1 / 16:
        fraction, exponent = fraction * 16, exponent - 1
    return bytes([exponent + (128 if value < 0 else 0)]) + int(
        fraction * 2**56
    ).to_bytes(7)


def build_xport_file(columns, rows):
    """Return an XPORT v5 file as bytes. Each column is a tuple of (name, ``float`` or ``str``, byte width)."""
    namestr_records, offset = b"", 0
    for column_number, (name, dtype, width) in enumerate(columns, start=1):
        prefix = struct.pack(
            ">4H", 1 if dtype is float else 2, 0, width, column_number
        ) + name.encode().ljust(8)
        namestr_records += (prefix.ljust(84) + offset.to_bytes(4)).ljust(140, b"\0")
        offset += width
    encoded_values = [
        (
            _encode_ibm_float(value)[:width]
            if dtype is float
            else (value or "").encode("latin-1").ljust(width)
        )
        for row in rows
        for value, (_, dtype, width) in zip(row, columns, strict=True)
    ]
    return b"".join(
        [
            _build_header_record("LIBRARY")
            + _build_descriptor_records("SAS", "SASLIB"),
            _build_header_record("MEMBER", "000000000000000001600000000140")
            + _build_header_record("DSCRPTR")
            + _build_descriptor_records("DATA", "SASDATA"),
            _build_header_record("NAMESTR", f"{len(columns):010d}".ljust(30, "0"))
            + _pad_to_record_boundary(namestr_records),
            _build_header_record("OBS")
            + _pad_to_record_boundary(b"".join(encoded_values)),
        ]
    )


def build_sas7bdat_file(columns, rows):
    """Return an uncompressed little-endian SAS7BDAT file as bytes: a header, a metadata page and a data page.

    Numeric columns are 8 bytes wide and use the DATE display format.
    """
    offsets = [
        sum(width for _, _, width in columns[:index])
        for index in range(len(columns) + 1)
    ]
    column_text = (
        bytes(6)
        + b"DATE    "
        + b"".join(name.encode().ljust(8) for name, _, _ in columns)
    )
    name_pointers = [
        struct.pack("<3H2x", 0, 16 + 8 * index, len(name))
        for index, (name, _, _) in enumerate(columns)
    ]
    column_attrs = [
        struct.pack("<2I2xBx", offset, width, 1 + (dtype is str))
        for offset, (_, dtype, width) in zip(offsets, columns)
    ]
    subheaders = [
        struct.pack("<I16x2I8xI440x", 0xF7F7F7F7, offsets[-1], len(rows), len(columns)),
        struct.pack("<2I", 0xF6F6F6F6, len(columns)),
        struct.pack("<iH", -3, len(column_text) + 2) + column_text,
        struct.pack("<i8x", -1) + b"".join(name_pointers) + bytes(8),
        struct.pack("<i8x", -4) + b"".join(column_attrs) + bytes(8),
        *[struct.pack("<i32x2H12x", -1026, 8, 4)] * len(columns),
    ]
    pointers = [
        struct.pack("<2I4x", 512 * index, len(entry))
        for index, entry in enumerate(subheaders, start=1)
    ]
    metadata_page = [
        struct.pack("<16x3H2x", 0, len(pointers), len(pointers)) + b"".join(pointers),
        *subheaders,
    ]
    encoded_values = [
        (
            struct.pack("<d", value)
            if dtype is float
            else value.encode("latin-1").ljust(width)
        )
        for row in rows
        for value, (_, dtype, width) in zip(row, columns, strict=True)
    ]
    page_size = 1 << 16
    return b"".join(
        [
            struct.pack("<32s5xB158x2I820x", magic, 1, 1024, page_size),
            b"".join(entry.ljust(512, b"\0") for entry in metadata_page).ljust(
                page_size, b"\0"
            ),
            (
                struct.pack("<16x3H2x", 0x100, len(rows), 0) + b"".join(encoded_values)
            ).ljust(page_size, b"\0"),
        ]
    )
