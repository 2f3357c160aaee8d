"""Order-independent document fingerprints that can be added to and subtracted from.

Each paragraph adds one vector for itself and one for each of its sentences.
A vector has 128 lanes of zeros and ones, taken from two hashes; a fingerprint
is their sum, lane by lane modulo 2^32, with the number of vectors in front.
Two lanes share a long. A document's fingerprint is thus the sum of its
paragraphs' fingerprints in any order, and inserting or deleting a paragraph is
one addition or subtraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANE_MASK = 0x0000000100000001
LOW = 0xFFFFFFFF


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as array<bigint>; null counts as empty, and blank lines add nothing.

    White space around a sentence does not count.
    """
    units = F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.array_append(F.split(p, r"(?<=[.!?]) "), p)))
    units = F.filter(F.transform(units, lambda u: F.trim(u)), lambda u: u != "")

    def sums(hashes: Column) -> Column:
        def lane_pair(j: Column) -> Column:
            bit = lambda h: F.call_function("shiftrightunsigned", h, j).bitwiseAND(F.lit(LANE_MASK))
            return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + bit(h))

        return F.transform(F.sequence(F.lit(0), F.lit(31)), lane_pair)

    def all_lanes(units: Column) -> Column:
        first = F.transform(units, lambda u: F.xxhash64(u))
        second = F.transform(units, lambda u: F.xxhash64(F.lit(1), u))  # the text is hashed under another seed
        return F.concat(F.array(F.size(units).cast("long")), sums(first), sums(second))

    return _let(units, all_lanes)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _by_lane(a: Column, b: Column, sign: int) -> Column:
    def pair(x: Column, y: Column) -> Column:
        high = F.call_function("shiftright", x, F.lit(32)) + sign * F.call_function("shiftright", y, F.lit(32))
        low = x.bitwiseAND(F.lit(LOW)) + sign * y.bitwiseAND(F.lit(LOW))
        return F.call_function("shiftleft", high, F.lit(32)).bitwiseOR(low.bitwiseAND(F.lit(LOW)))

    return F.zip_with(a, b, pair)


def insert(total: Column, part: Column) -> Column:
    """Fingerprint after ``part`` was added."""
    return _by_lane(total, part, 1)


def delete(total: Column, part: Column) -> Column:
    """Fingerprint after ``part``, which ``total`` holds, was taken out."""
    return _by_lane(total, part, -1)


def as_text(prints: Column) -> Column:
    """Fingerprint as hexadecimal digits, 16 for each long."""
    return F.lower(F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine, from 0 to 1, of two documents' counts of paragraphs and sentences.

    A lane's ones minus its zeros is a random signed sum, and the products of such
    sums average to the dot product of the counts. Equal fingerprints give
    exactly 1, and an empty document is unlike all others.
    """

    def signed(prints: Column) -> Column:
        count = F.element_at(prints, 1)
        lanes = F.slice(prints, 2, 64)
        halves = F.transform(lanes, lambda x: F.array(F.call_function("shiftright", x, F.lit(32)), x.bitwiseAND(F.lit(LOW))))
        return F.transform(F.flatten(halves), lambda ones: (2 * ones - count).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    def cosine(pair: Column) -> Column:
        size = F.sqrt(dot(pair["x"], pair["x"]) * dot(pair["y"], pair["y"]))
        return F.when(size > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(pair["x"], pair["y"]) / size))).otherwise(0.0)

    return F.when(a == b, 1.0).otherwise(_let(F.struct(signed(a).alias("x"), signed(b).alias("y")), cosine))
