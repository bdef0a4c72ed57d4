"""Zstandard compressed size as a measure of the information shared between two texts."""

from __future__ import annotations

import zstandard

# Allow short matches because words are short, and omit optional frame metadata so that it does not inflate the size.
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 3,
    "min_match": 4,
    "write_content_size": False,
    "write_checksum": False,
    "write_dict_id": False,
}
# Zstandard does not search for matches in the last bytes of its input, and stores short inputs raw unless they shrink.
_PADDING = bytes(48)


class CompressedSizeEstimator:
    """Computes the compressed size of inputs, using ``content`` as a raw-content dictionary."""

    def __init__(self, content: bytes = b""):
        parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
        dictionary = zstandard.ZstdCompressionDict(
            content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def __call__(self, data: bytes) -> int:
        return len(self._compressor.compress(data + _PADDING))
