"""SimHash fingerprints of texts and the search for near fingerprints.

Every pair of neighbouring words is a term. A term's 64-bit hash votes on the bits of the
fingerprint, once for each time it occurs; the sign of a bit's sum is the bit. Two votes
share one 64-bit counter, so 32 sums count all bits in generated code.

To find all fingerprints within a Hamming radius, the bits are cut into blocks. Two
fingerprints within the radius agree on all blocks but ``radius``; one table for each way
to choose the agreeing blocks, keyed by their bits, finds them all.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.llm.common import stored

BITS = 64
RADIUS = 3
BLOCKS = 6
_LANES = 0x0000000100000001
_BLANKS = " \t\n\x0b\f\r"
_ALL = 1_000_000_000  # more words than a text can hold


def fingerprints(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """Fingerprint of each text; rows equal in ``keys`` must hold equal texts.

    Returns ``keys`` and ``fingerprint`` (a long holding 64 bits). Equal texts have equal
    fingerprints. A null text counts as empty; without words there are no votes and all
    bits are 0.
    """
    trimmed = F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(_BLANKS))
    words = texts.select(*keys, F.when(trimmed != "", F.split(trimmed, f"[{_BLANKS}]+")).alias("words"))
    # Each word with the one after it; the last word stands alone.
    pairs = F.arrays_zip("words", F.slice("words", 2, _ALL).alias("after"))
    terms = words.select(*keys, F.explode_outer(pairs).alias("t"))
    # Rows that came more than once vote more often, which moves no sign.
    hashed = terms.select(*keys, F.when(F.col("t").isNotNull(), F.xxhash64("t.words", "t.after")).alias("h"))
    lanes = [
        F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_LANES))).alias(f"v{i}") for i in range(BITS // 2)
    ]
    votes = hashed.groupBy(*keys).agg(F.count("h").alias("n"), *lanes)
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low, high = F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"v{i}", 32)
        for count, at in ((low, i), (high, i + 32)):
            bits = bits.bitwiseOR(F.when(2 * count > F.col("n"), F.shiftleft(F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long")))
    return votes.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1: the estimated cosine of their term vectors.

    Unrelated texts differ in about half of the bits and score near 0, equal ones score 1.
    """
    differing = F.bit_count(a.bitwiseXOR(b))
    return F.when(differing >= BITS // 2, 0.0).otherwise(F.cos(differing * (3.141592653589793 / BITS)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    Takes any table with a ``fingerprint`` column and returns ``a``, ``b`` (``a < b``) and
    ``distance``. Equal fingerprints make one entry, so copies of a text cost nothing and
    are found again by joining on the fingerprint. Null fingerprints match nothing.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("radius must be at least 0 and below the number of blocks, which is 64 at most")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    distinct = stored(prints.select("fingerprint").dropna().distinct(), "fingerprints")
    tables = []
    for number, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        tables.append(F.struct(F.lit(number).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("key")))
    keyed = distinct.select("fingerprint", F.explode(F.array(*tables)).alias("k")).select("fingerprint", "k.table", "k.key")
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    pairs = left.join(right, ["table", "key"]).where("a < b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.where(distance <= radius).select("a", "b", distance.alias("distance")).distinct()
