"""Order-independent document fingerprints that follow insertions and deletions.

A text is the multiset of its paragraphs; long paragraphs are cut after
sentences, so that an edit touches only the parts around it. Each part is hashed
to a wide vector of zeros and ones, and the vectors of all parts are summed
modulo a power of two. The sum does not depend on their order, adding or taking
away a part is one addition or subtraction, and the distance of two sums
estimates how many parts two texts do not share.

A fingerprint is an array of longs: the number of parts, the sum of their hashes,
which tells different texts apart, and 64 counters of 14 bits, four to a long, by
which texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where a text is cut: at line ends and after the end of a sentence.
PART_END = r"[\r\n]+|(?<=[.!?])[ \t]+"
_ONES = 0x0001000100010001
_MODULUS = 0x3FFF3FFF3FFF3FFF
_TOP = 0x4000400040004000
_LANES = 16
_COUNTERS = _LANES * 4
#: Number of parts and sum of hashes count modulo this power.
_WHOLE = 1 << 62
_HALF = 1 << 13


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty, and an empty text gives zeros."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PART_END), lambda part: part != "")
    zero = F.lit(0).cast("long")

    def lane(hashes: Column, bit: int) -> Column:
        ones = F.lit(_ONES)
        return F.aggregate(
            hashes, zero, lambda total, h: (total + F.shiftrightunsigned(h, bit).bitwiseAND(ones)).bitwiseAND(F.lit(_MODULUS))
        )

    def sums(hashes: Column) -> Column:
        whole = F.aggregate(hashes, zero, lambda total, h: (total + F.shiftrightunsigned(h, 2)).bitwiseAND(F.lit(_WHOLE - 1)))
        return F.array(F.size(hashes).cast("long"), whole, *[lane(hashes, bit) for bit in range(_LANES)])

    # As a lambda's argument the hashes are computed once, not once for each sum.
    hashes = F.transform(parts, lambda part: F.xxhash64(part))
    return F.get(F.transform(F.array(hashes), sums), F.lit(0))


def _moduli(whole: int, lanes: int) -> Column:
    return F.array(*[F.lit(whole)] * 2, *[F.lit(lanes)] * _LANES)


def insert(whole: Column, added: Column) -> Column:
    """The fingerprint of a text to which the parts of another are added."""
    return F.zip_with(F.zip_with(whole, added, lambda a, b: a + b), _moduli(_WHOLE - 1, _MODULUS), lambda s, m: s.bitwiseAND(m))


def delete(whole: Column, removed: Column) -> Column:
    """The fingerprint of a text from which the parts of another are taken away."""
    lent = F.zip_with(whole, _moduli(_WHOLE, _TOP), lambda a, top: a.bitwiseOR(top))
    return F.zip_with(F.zip_with(lent, removed, lambda a, b: a - b), _moduli(_WHOLE - 1, _MODULUS), lambda d, m: d.bitwiseAND(m))


def as_hex(fingerprint: Column) -> Column:
    """The fingerprint as one string of hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda lane: F.lpad(F.lower(F.hex(lane)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of parts that two texts have in common, from 0 to 1.

    Equal fingerprints give 1. The estimate is off by about a fifth of the share
    that is not in common.
    """

    def counter(lane: Column, shift: int) -> Column:
        return F.shiftrightunsigned(lane, shift).bitwiseAND(F.lit(0x3FFF))

    def centred(difference: Column) -> Column:
        return F.pmod(difference + _HALF, F.lit(2 * _HALF)) - _HALF

    # Counters differ by about half the difference in parts, which may be more than they hold.
    parts_apart = F.get(a, F.lit(0)) - F.get(b, F.lit(0))
    half, odd = F.shiftright(parts_apart, 1), parts_apart.bitwiseAND(F.lit(1))
    squares = F.zip_with(
        F.slice(a, 3, _LANES),
        F.slice(b, 3, _LANES),
        lambda x, y: sum((2 * centred(counter(x, s) - counter(y, s) - half) - odd) ** 2 for s in (0, 16, 32, 48)),
    )
    apart = F.aggregate(squares, F.lit(0.0), lambda total, s: total + s) / _COUNTERS
    parts = F.get(a, F.lit(0)) + F.get(b, F.lit(0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / F.greatest(parts, F.lit(1))))
