"""Order MinHash fingerprints in Spark SQL functions alone.

A text's k-mers are runs of ``k`` short word pieces.  Each is hashed with its
occurrence number, the smallest are selected and put back in text order.  Hashes
of neighbouring tuples form the fingerprint, so moving or changing a passage
changes the tuples it touches and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and signs that are frequent in scripts with and without spaces.  Long unsplit text is cut after them.
_CUT_AFTER = r"aeiouAEIOU0-3\p{M}\p{P}的一是不了在有人这中のにはをたがでて"
_POSITION = (1 << 27) - 1  # low bits of a packed k-mer: its place in the text


def order_minhash(text: Column, k: int = 2, selected: int = 96, tuple_size: int = 2) -> Column:
    """The fingerprint of a text, an array of up to ``selected`` distinct 32-bit numbers.

    Pieces lie between white space.  Those over 64 characters are cut where their
    content decides, so an insertion changes the pieces near it and no others.  A text of fewer than ``k`` pieces has one k-mer, a null or blank text none and
    an empty fingerprint.  Every occurrence of a k-mer has the same chance to be
    selected, so repeated passages weigh as much as they are long.
    """
    text = F.coalesce(text, F.lit(""))
    pieces = F.split(text, r"\s+")
    cut = F.flatten(F.transform(pieces, lambda w: F.when(F.length(w) > 64, F.regexp_extract_all(
        w, F.lit(rf"(?s)[^{_CUT_AFTER}]{{0,63}}."), F.lit(0))).otherwise(F.array(w))))
    pieces = F.when(text.rlike(r"\S{65}"), cut).otherwise(pieces)
    hashes = F.transform(F.filter(pieces, lambda w: w != ""), lambda w: F.xxhash64(w))

    def packed(h: Column) -> Column:
        count = F.greatest(F.size(h) - (k - 1), F.least(F.size(h), F.lit(1)))
        # Hash above, place below: sorting orders equal k-mers by their occurrence.
        return F.transform(F.slice(h, 1, count), lambda x, i: F.xxhash64(
            x, *[F.get(h, i + j) for j in range(1, k)]).bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long")))

    kmer = lambda x: x.bitwiseAND(F.lit(~_POSITION))
    repeats = lambda ordered: lambda x, i: (i > 0) & (kmer(x) == kmer(F.get(ordered, i - 1)))

    def numbered(again: Column) -> Column:
        # Later occurrences, equal k-mers side by side: hash each with its number, its place still below.
        begins = F.filter(F.transform(again, lambda x, i: F.when(~repeats(again)(x, i), i)), lambda i: i.isNotNull())
        return once(begins, lambda begins: F.flatten(F.transform(begins, lambda begin, run: F.transform(
            F.slice(again, begin + 1, F.coalesce(F.get(begins, run + 1), F.size(again)) - begin),
            lambda x, n: kmer(F.xxhash64(kmer(x), n)).bitwiseOR(x.bitwiseAND(F.lit(_POSITION)))))))

    def least(ordered: Column) -> Column:
        # A first occurrence keeps its k-mer's hash, so the least of them stand in front, among later ones.
        return once(F.filter(ordered, repeats(ordered)), lambda again: F.slice(F.sort_array(F.concat(
            F.filter(F.slice(ordered, 1, F.size(again) + selected), lambda x, i: ~repeats(ordered)(x, i)),
            numbered(again))), 1, selected))

    def in_text_order(chosen: Column) -> Column:
        return F.sort_array(F.transform(chosen, lambda x: F.struct(
            x.bitwiseAND(F.lit(_POSITION)).alias("place"), kmer(x).alias("h"))))

    def tuples(ordered: Column) -> Column:
        return F.array_distinct(F.transform(ordered, lambda s, i: F.xxhash64(
            s["h"], *[F.get(ordered, i + j)["h"] for j in range(1, tuple_size)]).bitwiseAND(F.lit(0xFFFFFFFF))))

    # A function's argument is an expression; bound to a lambda variable it is evaluated once.
    once = lambda value, use: F.flatten(F.transform(F.array(value), use))
    smallest = once(once(hashes, lambda h: F.sort_array(packed(h))), least)
    return once(in_text_order(smallest), tuples)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits a number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Shared tuples by those of the longer fingerprint, 0 to 1.  Two empty ones are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)
