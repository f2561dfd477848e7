"""Protocol Buffers serialization of monitoring records, for producers and dashboards that don't support JSON.

``from_protobuf`` and ``to_protobuf`` require the full message descriptor and drop unknown fields. Copies must
preserve every field, so this format needs only the record's field numbers and passes all other fields through
byte for byte. Encoding is a column expression; decoding is vectorized in NumPy, one field per message at a time.
"""

import sys
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.plans.reuse import with_column_no_pushdown
from flowtally.schemas import RECORD_SCHEMA, RECORD_FIELDS

# Protocol Buffers wire types, and the byte widths of the two fixed-size types.
VARINT = 0
LENGTH_DELIMITED = 2
FIXED_WIDTHS = {1: 8, 5: 4}

UNKNOWN_TYPE = "UNRECOGNIZED"
NUMERIC_FIELDS = ("client_type", "msg_count")

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ProtobufFormat:
    """Protobuf payload format. Invalid payloads get the reason ``empty``, ``not_utf8`` or ``malformed``.

    ``field_numbers`` maps each record field in the message to its field number, ``client_types`` maps each client
    type to its enum value, and ``header`` holds any bytes that producers prepend to the message.
    """

    field_numbers: Mapping[str, int]
    client_types: Mapping[str, int]
    header: bytes = b""

    def __post_init__(self) -> None:
        unknown_fields = set(self.field_numbers) - set(RECORD_FIELDS)
        if unknown_fields:
            raise ValueError(
                f"{sorted(unknown_fields)} are not among the record fields {RECORD_FIELDS}"
            )
        if len(set(self.field_numbers.values())) < len(self.field_numbers):
            raise ValueError("two record fields share a field number")

    def parse(self, envelopes: DataFrame) -> DataFrame:
        fields = F.col("_fields")
        payload = F.col("payload")
        string_fields = [
            fields[name].cast("string")
            for name in self.field_numbers
            if name not in NUMERIC_FIELDS
        ]
        reason = (
            F.when(F.coalesce(F.length(payload), F.lit(0)) == 0, "empty")
            .when(
                ~F.startswith(payload, F.lit(self.header)) | fields["is_malformed"],
                "malformed",
            )
            .when(~F.is_valid_utf8(F.concat_ws(" ", *string_fields)), "not_utf8")
        )
        parsed = {
            "record": F.when(reason.isNull(), self._record(fields)),
            "extras": fields["extras"],
            "reason": reason,
        }
        return (
            with_column_no_pushdown(envelopes, "_fields", self._fields())
            .withColumns(parsed)
            .drop("_fields")
        )

    def parse_unchecked(self) -> Column:
        return self._record(self._fields())

    def serialize(self, extras: Column) -> Column:
        encoded_fields = [*map(self._field, self.field_numbers), extras.cast("binary")]
        return F.concat(
            F.lit(self.header),
            *(F.coalesce(field, F.lit(b"")) for field in encoded_fields),
        )

    def _fields(self) -> Column:
        field_numbers = dict(self.field_numbers)
        columns = [
            f"{name} {'bigint' if name in NUMERIC_FIELDS else 'binary'}"
            for name in field_numbers
        ]

        @F.arrow_udf(", ".join([*columns, "extras binary", "is_malformed boolean"]))
        def decode_fields(messages: pa.Array) -> pa.Array:
            return _read_fields(messages, field_numbers)

        return decode_fields(
            F.coalesce(F.substr("payload", F.lit(len(self.header) + 1)), F.lit(b""))
        )

    def _record(self, fields: Column) -> Column:
        """Build the record struct. Producers omit zero-valued enums, so a missing client type defaults to 0."""
        values = {
            name: fields[name] if name in self.field_numbers else F.lit(None)
            for name in RECORD_FIELDS
        }
        raw_type = values["client_type"]
        types = (
            F.when(F.coalesce(raw_type, F.lit(0)) == number, name)
            for name, number in self.client_types.items()
        )
        values["client_type"] = F.coalesce(
            *types, F.when(raw_type.isNotNull(), UNKNOWN_TYPE)
        )
        return F.struct(*values.values()).cast(f"struct<{RECORD_SCHEMA}>")

    def _field(self, name: str) -> Column:
        """Encode the tag and value of one record field. The result is null if the value is null."""
        tag = self.field_numbers[name] << 3
        if name == "client_type":
            values = (
                F.when(F.col(name) == key, F.lit(_encode_varint(value)))
                for key, value in self.client_types.items()
            )
            unknown_type_error = F.raise_error(
                F.format_string("the layout has no value for client type '%s'", name)
            )
            return F.concat(
                F.lit(_encode_varint(tag | VARINT)),
                F.coalesce(*values, unknown_type_error),
            )
        if name == "msg_count":
            return F.concat(
                F.lit(_encode_varint(tag | VARINT)), _encode_varint_column(name)
            )
        length = _encode_varint_column(f"bigint(octet_length({name}))")
        return F.concat(
            F.lit(_encode_varint(tag | LENGTH_DELIMITED)),
            length,
            F.col(name).cast("binary"),
        )


def _read_fields(messages: pa.Array, field_numbers: Mapping[str, int]) -> pa.Array:
    """Decode each message into the last value of each known field, its unknown fields' bytes and a malformed flag."""
    messages = pa.concat_arrays([messages.cast(pa.large_binary())])
    message_offsets = np.frombuffer(messages.buffers()[1], np.int64)[
        : len(messages) + 1
    ]
    data = np.append(np.frombuffer(messages.buffers()[2], np.uint8), np.uint8(0))
    is_malformed = np.zeros(len(messages), bool)
    row, number, wire_type, value, start, end = _scan_fields(
        data, message_offsets, is_malformed
    )

    def gather_bytes(selection: np.ndarray, range_start: np.ndarray) -> pa.Array:
        sizes = end[selection] - range_start[selection]
        content = data[
            np.repeat(end[selection] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        ]
        offsets = np.append(
            0, np.bincount(row[selection], sizes, len(messages)).cumsum()
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(messages),
            [None, pa.py_buffer(offsets), pa.py_buffer(content)],
        )

    columns = {}
    for name, target_number in field_numbers.items():
        is_numeric = name in NUMERIC_FIELDS
        is_target = number == target_number
        has_valid_type = wire_type == (VARINT if is_numeric else LENGTH_DELIMITED)
        is_malformed[row[is_target & ~has_valid_type]] = True
        last_idx = np.full(len(messages), -1)
        np.maximum.at(
            last_idx,
            row[is_target & has_valid_type],
            np.flatnonzero(is_target & has_valid_type),
        )
        values = (
            pa.array(np.append(value, 0)[last_idx])
            if is_numeric
            else gather_bytes(last_idx[last_idx >= 0], end - value)
        )
        columns[name] = values.take(
            pa.array(np.arange(len(messages)), mask=last_idx < 0)
        )
    columns["extras"] = gather_bytes(
        ~np.isin(number, list(field_numbers.values())), start
    )
    return pa.record_batch({**columns, "is_malformed": is_malformed}).to_struct_array()


def _scan_fields(
    data: np.ndarray, offsets: np.ndarray, is_malformed: np.ndarray
) -> np.ndarray:
    """Return the message index, field number, wire type, value or length, start and end of every field.

    Each iteration reads one field per message. Updates ``is_malformed`` in place.
    """
    rows = np.flatnonzero(np.diff(offsets))
    field_chunks = [np.empty((6, 0), np.int64)]
    start = offsets[rows]
    while len(rows):
        tag, tag_end = _read_varints(data, start)
        (number, wire_type), (value, value_end) = np.divmod(tag, 8), _read_varints(
            data, tag_end
        )
        ends_by_type = {kind: tag_end + width for kind, width in FIXED_WIDTHS.items()}
        length = np.where((value < 0) | (value > len(data)), len(data), value)
        ends_by_type |= {VARINT: value_end, LENGTH_DELIMITED: value_end + length}
        end = np.select(
            [wire_type == kind for kind in ends_by_type],
            list(ends_by_type.values()),
            len(data),
        )
        is_valid = (number > 0) & (end <= offsets[rows + 1])
        is_malformed[rows[~is_valid]] = True
        field_chunks.append(
            np.stack([rows, number, wire_type, value, start, end])[:, is_valid]
        )
        has_more = is_valid & (end < offsets[rows + 1])
        rows, start = rows[has_more], end[has_more]
    fields = np.hstack(field_chunks)
    return fields[:, np.argsort(fields[0], kind="stable")]


def _read_varints(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and end offsets of the varints at ``start``. Those over ten bytes end past all messages."""
    value = np.zeros_like(start)
    end = np.full_like(start, len(data))
    unfinished = np.arange(len(start))
    for byte_idx in range(10):
        byte = data.take(start[unfinished] + byte_idx, mode="clip").astype(np.int64)
        value[unfinished] |= (byte & 0x7F) << (7 * byte_idx)
        finished = unfinished[byte < 0x80]
        unfinished = unfinished[byte >= 0x80]
        end[finished] = start[finished] + byte_idx + 1
    return value, end


def _encode_varint(value: int) -> bytes:
    encoded = bytearray()
    while value >= 0x80:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*encoded, value])


def _encode_varint_column(value_expr: str) -> Column:
    """Encode a 64-bit SQL expression as a varint: seven data bits and one continuation bit per byte."""
    hex_expr = "'01'"
    for shift in range(56, -1, -7):
        rest = f"shiftrightunsigned({value_expr}, {shift})"
        hex_expr = f"if(({rest} & ~127) = 0, lpad(hex({rest}), 2, '0'), concat(hex(({rest} & 127) | 128), {hex_expr}))"
    return F.expr(f"unhex({hex_expr})")
