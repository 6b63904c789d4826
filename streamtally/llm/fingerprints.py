"""Document fingerprints by one-permutation MinHash, with column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
BITS = 4  # kept of each bin: one hexadecimal digit
PROBES = 8
SHINGLE = 5
_CHANCE = 2.0**-BITS
_CLOSING = 2**56 - 1
_SPACE = " \t\n\x0b\f\r"


def add_fingerprint(docs: DataFrame, text: Column, name: str = "fingerprint") -> DataFrame:
    """`docs` with a fingerprint of `text` in column `name`: 256 hexadecimal digits, one per bin.

    Words are runs without white space, in lower case. Each run of five words (of all words, if
    there are fewer) is hashed once; the hash's high bits choose a bin and the smallest hash of a bin
    stays. An empty bin copies the filled bin that comes first in an order of bins of its own, which
    two texts share with a probability equal to their similarity. Equal texts have equal fingerprints.
    Texts that are null or without words have the empty fingerprint.

    Each step is a column of its own, since a column used inside a lambda must not be an expression
    that is worked out anew for every element.
    """
    x = lambda step: F.col(f"_{name}_{step}")
    bin_of = lambda value: F.shiftright(value, 56)
    words = F.transform(F.split(F.lower(F.btrim(text, F.lit(_SPACE))), f"[{_SPACE}]+"), lambda w: F.xxhash64(w))
    run = lambda i: F.xxhash64(*[F.get(x("words"), i + k) for k in range(SHINGLE)])
    runs = F.transform(F.sequence(F.lit(0), F.size(x("words")) - SHINGLE), run)
    runs = F.when(F.size(x("words")) >= SHINGLE, runs).otherwise(F.array(F.xxhash64(x("words"))))
    # The largest value that each bin can hold closes it, so that sorting leaves one first value per bin.
    closing = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda i: F.shiftleft(i.cast("long"), 56).bitwiseOR(_CLOSING))

    def filled(value: Column, place: Column) -> Column:
        probes = [F.get(x("bins"), F.pmod(F.xxhash64(place, F.lit(step)), F.lit(BINS)).cast("int")) for step in range(PROBES)]
        others = F.transform(x("own"), lambda own: F.struct(F.xxhash64(place, bin_of(own)), own.alias("own")))
        return F.coalesce(value, *probes, F.array_min(others)["own"])

    steps = {
        "words": F.when(text.rlike(f"[^{_SPACE}]"), words),
        "sorted": F.sort_array(F.concat(runs, closing)),
        "first": F.filter(x("sorted"), lambda own, i: (i == 0) | (bin_of(own) != bin_of(F.get(x("sorted"), i - 1)))),
        "bins": F.transform(x("first"), lambda own: F.when(own.bitwiseAND(_CLOSING) != _CLOSING, own)),
        "own": F.array_compact(x("bins")),
        "full": F.transform(x("bins"), filled),
    }
    for step, column in steps.items():
        docs = docs.withColumn(f"_{name}_{step}", column)
    digits = F.array_join(F.transform(x("full"), lambda value: F.lower(F.hex(value.bitwiseAND(2**BITS - 1)))), "")
    return docs.withColumn(name, F.when(x("words").isNull(), "").otherwise(digits)).drop(*[f"_{name}_{step}" for step in steps])


def likeness(left: Column, right: Column) -> Column:
    """Estimated similarity of two fingerprinted texts, from 0 to 1.

    Unrelated bins agree in their kept bits once in 16 times; the share of equal digits is corrected
    for that. Two empty fingerprints are alike (1), an empty and a full one are not (0).
    """
    packed = lambda fingerprint, i: F.conv(F.substring(fingerprint, 16 * i + 1, 16), 16, -10).cast("long")

    def unequal(i: int) -> Column:
        bits = packed(left, i).bitwiseXOR(packed(right, i))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(0x1111111111111111))

    equal = 1 - sum(unequal(i) for i in range(BINS // 16)) / BINS
    estimate = F.greatest(F.lit(0.0), (equal - _CHANCE) / (1 - _CHANCE))
    return F.when((left == "") | (right == ""), (left == right).cast("double")).otherwise(estimate)
