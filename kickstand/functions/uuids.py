"""Time-based (version 1) UUIDs, following the RFC 9562 layout."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions.times import interval_literal, micros_between, time_literal

# Bits that distinguish UUIDs with the same timestamp: 14 clock sequence bits and 47 node bits. The
# remaining node bit (multicast) is always set to indicate that the node is not a MAC address.
SERIAL_BITS = 61

_EPOCH = datetime(1582, 10, 15)
_TICKS_PER_MICROSECOND = 10
_TICK_BITS = 60


def _hex_digits(
    value: Column, bit_offset: int, num_bits: int, num_digits: int, flags: int = 0
) -> Column:
    field = (
        F.shiftright(value, bit_offset).bitwiseAND((1 << num_bits) - 1).bitwiseOR(flags)
    )
    return F.lpad(F.hex(field), num_digits, "0")


def time_uuid(time: Column, serial: Column) -> Column:
    """Build a UUID from a UTC timestamp and a serial number; null outside the years 1582-5236."""
    ticks = micros_between(time_literal(_EPOCH), time) * _TICKS_PER_MICROSECOND
    first_node_byte = F.shiftleft(F.shiftright(serial, 40), 1)
    groups = (
        _hex_digits(ticks, 0, 32, 8),
        _hex_digits(ticks, 32, 16, 4),
        _hex_digits(ticks, 48, 12, 4, flags=0x1000),
        _hex_digits(serial, 47, 14, 4, flags=0x8000),
        F.concat(
            _hex_digits(first_node_byte, 0, 8, 2, flags=1),
            _hex_digits(serial, 0, 40, 10),
        ),
    )
    return F.when(
        F.shiftright(ticks, _TICK_BITS) == 0, F.lower(F.concat_ws("-", *groups))
    )


def uuid_time(uuid: Column) -> Column:
    """Extract the timestamp from a version 1 UUID."""
    ticks_hex = F.concat(uuid.substr(16, 3), uuid.substr(10, 4), uuid.substr(1, 8))
    ticks = F.conv(ticks_hex, 16, 10).cast("bigint")
    micros = F.call_function("div", ticks, F.lit(_TICKS_PER_MICROSECOND))
    return time_literal(_EPOCH) + interval_literal(1) * micros
