"""Vectorised word hashing shared by the text operators.

Words are runs of bytes that are not separators. All functions take whole
batches of texts, so the work per word is a few array operations and no Python
loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII byte that is neither a letter nor a digit.
NOT_WORD = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the sequences that begin at ``starts``, each reaching to the next.

    Every value is hashed together with its place, so that no pattern of values can
    cancel out in the sum, as patterns do in a polynomial modulo a power of two.
    """
    place = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    terms = mix((values.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
    return mix(np.add.reduceat(terms, starts))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of every ``width`` values in a row; none if there are fewer."""
    n = max(0, len(values) - width + 1)
    sums = np.append(np.uint64(0), np.cumsum(values * _power_table("up", _BASE, len(values)), dtype=np.uint64))
    return mix((sums[width:] - sums[:n]) * _power_table("down", _INVERSE, n)) if n else np.empty(0, np.uint64)


def word_hashes(
    texts: list[str | None], separators: bytes = WHITE_SPACE, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, ...]:
    """64-bit hashes of the words of all texts in order, and each text's word count.

    Equal words have equal hashes, whatever text they stand in. Null counts as empty.
    For each length in ``stems`` an array follows with the hashes of the words' first bytes.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(separators, np.uint8)] = False
    inside = is_word[data]
    edges = np.diff(inside.view(np.int8), prepend=np.int8(0))
    starts = np.flatnonzero(edges == 1)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts, *(np.empty(0, np.uint64) for _ in stems)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, len(data))
    terms *= inside
    back = _power_table("down", _INVERSE, len(data))[starts]
    whole = mix(np.add.reduceat(terms, starts) * back)
    cut = []
    if stems:
        lengths = np.diff(starts, append=len(data))
        place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)
        for stem in stems:
            cut.append(mix(np.add.reduceat(terms[starts[0] :] * (place < stem), starts - starts[0]) * back))
    return whole, counts, *cut


def chunks(texts: Iterable[str | None], chars: int = 1 << 20) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``chars`` characters, so that work arrays stay small."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
