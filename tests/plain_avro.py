"""An unoptimized reference Avro codec, written from the specification and used to verify the library."""

from __future__ import annotations

import io
import struct

_BITS = {"int": 32, "long": 64}
_FLOAT_FORMATS = {"float": "<f", "double": "<d"}


def encode(schema, value) -> bytes:
    """Encode a value as Avro binary. Raise ValueError if it does not match the schema."""
    if isinstance(schema, list):
        branch = next(
            i
            for i, branch_type in enumerate(schema)
            if (branch_type == "null") == (value is None)
        )
        return _encode_varint(branch) + (
            b"" if value is None else encode(schema[branch], value)
        )
    if "symbols" in schema:
        return _encode_varint(schema["symbols"].index(value))
    if "items" in schema and isinstance(value, list):
        block = _encode_varint(len(value)) + b"".join(
            encode(schema["items"], item) for item in value
        )
        return block + b"\x00" if value else block
    if schema == "bytes" and isinstance(value, bytes):
        return _encode_varint(len(value)) + value
    if schema in list(_FLOAT_FORMATS) and type(value) in (int, float):
        return struct.pack(_FLOAT_FORMATS[schema], value)
    if "fields" in schema and isinstance(value, dict):
        if any(f["name"] not in value and "default" not in f for f in schema["fields"]):
            raise ValueError("a field without default is absent")
        return b"".join(
            encode(f["type"], value.get(f["name"], f.get("default")))
            for f in schema["fields"]
        )
    if schema == "string" and isinstance(value, str):
        return _encode_varint(len(value.encode())) + value.encode()
    if schema == "boolean" and isinstance(value, bool):
        return bytes([value])
    if schema in ("int", "long") and type(value) is int:
        return _encode_varint(_check_range(value, schema))
    raise ValueError(f"{value!r} is no {schema}")


def decode(schema, body: bytes):
    """Decode one Avro value, ignoring trailing bytes. Raise ValueError if it is truncated or malformed."""
    return _read(schema, io.BytesIO(body))


def frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def _read(schema, stream: io.BytesIO):
    if isinstance(schema, dict):
        return {
            field["name"]: _read(field["type"], stream) for field in schema["fields"]
        }
    if schema == "null":
        return None
    if schema == "boolean":
        return _get_choice([False, True], _take(stream, 1)[0])
    number = _read_varint(stream)
    if isinstance(schema, list):
        return _read(_get_choice(schema, number), stream)
    return (
        _take(stream, _check_range(number, "int")).decode()
        if schema == "string"
        else _check_range(number, schema)
    )


def _get_choice(choices: list, index: int):
    if not 0 <= index < len(choices):
        raise ValueError("no such branch")
    return choices[index]


def _take(stream: io.BytesIO, length: int) -> bytes:
    data = stream.read(max(length, 0))
    if len(data) != length:
        raise ValueError("cut off")
    return data


def _check_range(number: int, avro_type: str) -> int:
    if not -(2 ** (_BITS[avro_type] - 1)) <= number < 2 ** (_BITS[avro_type] - 1):
        raise ValueError("out of range")
    return number


def _encode_varint(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    buffer = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        buffer.append(low_bits + 128)
    return bytes([*buffer, zigzag])


def _read_varint(stream: io.BytesIO) -> int:
    zigzag = 0
    for position in range(10):
        byte = _take(stream, 1)[0]
        zigzag += byte % 128 * 128**position
        if byte < 128:
            return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
    raise ValueError("varint too long")
