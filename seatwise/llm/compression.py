"""Compression lengths of short texts under given dictionaries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import zstandard

# zstandard stores a short text as it is unless compression saves a few bytes.
# Control characters that every dictionary ends with go before the text: they
# always compress, and so each byte saved in the text shows.
LEAD = bytes(range(1, 32))


def compressed_lengths(content: bytes, level: int = 3) -> Callable[[Iterable[bytes]], list[int]]:
    """A function from texts to their lengths when each is compressed with
    ``content`` as raw dictionary content. The texts begin with ``LEAD``."""
    known = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=level)
    compress = zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False,
                                        write_checksum=False, write_dict_id=False).compress
    return lambda texts: list(map(len, map(compress, texts)))


def trained_content(samples: list[bytes], size: int) -> bytes:
    """A dictionary of about ``size`` bytes trained on ``samples``; where they
    are too few to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples, d=6, k=32).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]
