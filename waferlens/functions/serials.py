"""Parse head serial numbers and convert them to and from image file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substring, when

from waferlens.functions.values import as_column

IMAGE_SUFFIX = ".png"


def wafer_code(serial: Column | str) -> Column:
    """Extract the code of the head's wafer: characters 2-3, or fewer if the serial is short."""
    return substring(serial, 2, 2)


def lot_id(serial: Column | str) -> Column:
    """Extract the wafer's substrate lot ID: characters 2-6, or fewer if the serial is short."""
    return substring(serial, 2, 5)


def image_file_name(serial: Column | str) -> Column:
    """Return the image file name for a head, ``<serial>.png``."""
    return concat(serial, lit(IMAGE_SUFFIX))


def serial_from_file_name(file_name: Column | str) -> Column:
    """Extract the serial from ``<serial>.png``, or return null if the file name does not match that pattern."""
    file_name = as_column(file_name)
    serial_length = length(file_name) - len(IMAGE_SUFFIX)
    return when(
        file_name.endswith(IMAGE_SUFFIX) & (serial_length > 0),
        left(file_name, serial_length),
    )
