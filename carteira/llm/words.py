"""Words of a text, and their hashes."""

from zlib import crc32

import numpy as np

#: ASCII characters but letters and digits part words.
WORD_BYTES = bytes(b if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    """Every lower-cased word of the whole text in UTF-8; none for null."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def word_hashes(text: str | None) -> np.ndarray:
    """32-bit hash of every lower-cased word of the whole text; none for null."""
    words = split_words(text)
    return np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
