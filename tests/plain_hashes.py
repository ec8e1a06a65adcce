"""Pure-Python reference implementations of the Java String.hashCode and Murmur2 key hashes."""

import struct

_UINT32_MODULUS = 2**32
_MURMUR2_MULTIPLIER = 0x5BD1E995


def reference_string_hash(text: str) -> int:
    code_units = [
        unit for (unit,) in struct.iter_unpack(">H", text.encode("utf-16-be"))
    ]
    return _to_int32(
        sum(unit * 31**power for power, unit in enumerate(reversed(code_units)))
    )


def reference_murmur2(text: str) -> int:
    data = text.encode()
    tail_start = len(data) // 4 * 4
    state = 0x9747B28C ^ len(data)
    for (block,) in struct.iter_unpack("<I", data[:tail_start]):
        block = block * _MURMUR2_MULTIPLIER % _UINT32_MODULUS
        state = (
            state * _MURMUR2_MULTIPLIER ^ (block ^ block >> 24) * _MURMUR2_MULTIPLIER
        ) % _UINT32_MODULUS
    if data[tail_start:]:
        state = (
            (state ^ int.from_bytes(data[tail_start:], "little"))
            * _MURMUR2_MULTIPLIER
            % _UINT32_MODULUS
        )
    state = (state ^ state >> 13) * _MURMUR2_MULTIPLIER % _UINT32_MODULUS
    return _to_int32(state ^ state >> 15)


def _to_int32(value: int) -> int:
    return (value + _UINT32_MODULUS // 2) % _UINT32_MODULUS - _UINT32_MODULUS // 2
