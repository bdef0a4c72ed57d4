"""Detect image formats from magic bytes, since extensions in URLs and file names are often wrong."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, substring, when

PNG = "png"
# File signatures by format, as regular expressions over the hex-encoded header.
SIGNATURES = {
    PNG: "89504E470D0A1A0A",
    "jpeg": "FFD8FF",
    "tiff": "49492A00|4D4D002A",
    "gif": "474946383[79]61",
    "bmp": "424D.{8}0{8}",
}


def picture_format(content: Column | str) -> Column:
    """Return the format in `SIGNATURES` that matches the header, or null. Truncated files can still match."""
    header_hex = F.hex(substring(content, 1, 10))
    return coalesce(
        *[
            when(header_hex.rlike(f"^({pattern})"), name)
            for name, pattern in SIGNATURES.items()
        ]
    )
