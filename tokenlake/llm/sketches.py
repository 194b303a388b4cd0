"""Document fingerprints by threshold-scaled sketches.

A sketch keeps every hash of a text's 5-word shingles that lies below one fixed fraction of the hash range. Sketches
of any two texts therefore sample the same shingles, however unequal their lengths; the sketch of two texts put
together is the union of theirs, and the share of common hashes estimates how much of one text another contains.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenlake.llm.words import let, words

#: Share of the hash range that is kept.
FRACTION = 0.25


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """The kept shingle hashes of a text, in order and each once.

    A text with fewer than five words is one shingle, one without words (or null) has an empty sketch. If no hash is
    below the threshold, the least one is kept, so that different short texts don't all look the same.
    """
    tokens = F.transform(words(text), lambda w: F.xxhash64(w))
    joined = lambda h, ahead, width: F.transform(F.slice(h, 1, F.greatest(F.size(ahead) - width, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(ahead, i + width)))
    fives = lambda t: let(joined(t, t, 1), lambda pairs: let(joined(pairs, pairs, 2), lambda fours: joined(fours, t, 4)))
    limit = int((fraction - 0.5) * 2**64)

    def kept(hashes: Column) -> Column:
        low = F.filter(hashes, lambda h: h < F.lit(limit))
        return F.array_sort(F.array_distinct(let(low, lambda x: F.when((F.size(x) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(x))))

    shingles = let(tokens, lambda t: F.when(F.size(t) >= 5, fives(t)).when(F.size(t) > 0, F.array(F.xxhash64(t))).otherwise(F.array().cast("array<bigint>")))
    return let(shingles, kept)


def as_text(hashes: Column) -> Column:
    """A sketch as a string of hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def containment(a: Column, b: Column) -> Column:
    """How much of the smaller of two sketched texts the other contains, from 0 to 1; 1 for two empty sketches."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))
