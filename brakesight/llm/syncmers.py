"""Document fingerprinting with closed syncmers (Edgar, 2021), using only native Spark expressions.

A k-mer is a sequence of ``k`` consecutive text units. It is a closed syncmer if the s-mer with the smallest hash is
its first or last. Selection depends only on the k-mer, so a passage yields the same anchors in any context, and at
least one of every ``k - s`` consecutive k-mers is selected. Anchors record their positions so that a shared passage
can be located in each text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from brakesight.llm.documents import let

# Character-level units, the finest granularity; works well with k = 32 and s = 8.
CHARACTER = "(?s)."

# Any character except ASCII whitespace and scripts without spaces: Thai to Myanmar, Khmer, Chinese and Japanese.
_IN_WORD = (
    r"[\x21-\u0DFF\x00-\x08\x0E-\x1F\u10A0-\u177F\u1800-\u2E7F\uA000-\uD7FF\uE000-\uF8FF\uFB00-\uFEFF"
    # Java lookbehind works on code points only if the pattern contains an unescaped supplementary (non-BMP) character.
    "\ufff0-\U0001fffd\U00040000-\U0010fffd]"
)
# Matches a whole word of up to 32 characters. Longer runs and scripts without spaces are split into single characters,
# so that their units do not depend on where the run starts.
WORD_OR_CHARACTER = (
    rf"(?=[^\x20\x09-\x0D])(?:(?<!{_IN_WORD}){_IN_WORD}{{1,32}}+(?!{_IN_WORD})|(?s:.))"
)


@dataclass(frozen=True)
class Syncmers:
    """Closed-syncmer anchor selector. ``unit`` is a regex; about 2 / (k - s + 1) of the k-mers are selected.

    Two texts are guaranteed to share an anchor if they share a passage of 2 * k - s - 1 units.
    """

    k: int = 5
    s: int = 2
    unit: str = WORD_OR_CHARACTER

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("The inner length s must be at least 1 and below k.")

    def anchors(self, text: Column) -> Column:
        """Return the 48-bit ``hash`` and zero-based ``position``, in units, of each closed syncmer in a text.

        A text too short to contain a syncmer, including empty or null text, falls back to one anchor for the whole
        text and one per unit, so that short texts can still match partially.
        """
        units = regexp_extract_all(
            coalesce(text.cast("string"), lit("")), lit(self.unit), 0
        )
        return let(
            transform(units, lambda unit: xxhash64(unit)), self._anchors_of_units
        )

    def _anchors_of_units(self, units: Column) -> Column:
        def build_anchor(value: Column, pos: Column) -> Column:
            return struct(
                shiftrightunsigned(xxhash64(value), 16).alias("hash"),
                pos.alias("position"),
            )

        def build_anchors_at(positions: Column) -> Column:
            syncmer_anchors = transform(
                positions,
                lambda pos: build_anchor(F.slice(units, pos + 1, self.k), pos),
            )
            fallback_anchors = concat(
                array(build_anchor(units, lit(0))), transform(units, build_anchor)
            )
            return when(size(positions) > 0, syncmer_anchors).otherwise(
                array_distinct(fallback_anchors)
            )

        smer_hashes = transform(
            _starts(units, self.s),
            lambda pos: xxhash64(F.slice(units, pos + 1, self.s)),
        )
        return let(let(smer_hashes, self._closed_places), build_anchors_at)

    def _closed_places(self, smer_hashes: Column) -> Column:
        n_smers = self.k - self.s + 1
        return F.filter(
            _starts(smer_hashes, n_smers),
            lambda pos: least(smer_hashes[pos], smer_hashes[pos + n_smers - 1])
            == array_min(F.slice(smer_hashes, pos + 1, n_smers)),
        )


def _starts(values: Column, length: int) -> Column:
    """Return the zero-based start position of every sliding window of ``length`` values."""
    last_start = size(values) - length
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def encode_fingerprint(anchors: Column) -> Column:
    """Encode anchors as a single string, such as '9F03A1C47B20@4 1E88D0F3A951@7'."""
    return array_join(
        transform(
            anchors,
            lambda anchor: concat_ws("@", F.hex(anchor["hash"]), anchor["position"]),
        ),
        " ",
    )


def parse_fingerprint(fingerprint: Column) -> Column:
    """Parse a fingerprint string into anchors. Inverse of :func:`encode_fingerprint`."""
    return transform(
        split(fingerprint, " "),
        lambda entry: struct(
            conv(substring_index(entry, "@", 1), 16, 10).cast("bigint").alias("hash"),
            substring_index(entry, "@", -1).cast("int").alias("position"),
        ),
    )


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity, from 0 to 1, of two texts' sets of anchor hashes."""
    return size(array_intersect(left["hash"], right["hash"])) / size(
        array_union(left["hash"], right["hash"])
    )


def align_anchors(left: Column, right: Column) -> Column:
    """Return the first ``left`` and ``right`` position of each shared anchor, ordered by left position.

    A copied passage appears as a run of entries with a constant offset between the two positions.
    """

    def tag_side(anchors: Column, sign: int) -> Column:
        return transform(
            anchors,
            lambda anchor: struct(
                anchor["hash"], (sign * (anchor["position"] + 1)).alias("place")
            ),
        )

    # Left positions are negated, so sorting makes an anchor's first occurrences in the two texts adjacent.
    def find_matches(sorted_anchors: Column) -> Column:
        def match_with_next(anchor: Column, i: Column) -> Column:
            next_anchor = get(sorted_anchors, i + 1)
            is_match = (
                (anchor["hash"] == next_anchor["hash"])
                & (anchor["place"] < 0)
                & (next_anchor["place"] > 0)
            )
            return when(
                is_match,
                struct(
                    (-anchor["place"] - 1).alias("left"),
                    (next_anchor["place"] - 1).alias("right"),
                ),
            )

        return sort_array(array_compact(transform(sorted_anchors, match_with_next)))

    tagged_anchors = concat(tag_side(left, -1), tag_side(right, 1)).cast(
        "array<struct<hash: bigint, place: int>>"
    )
    return let(sort_array(tagged_anchors), find_matches)


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full ``text``, without a shuffle.

    Identical texts have identical fingerprints, and null text is treated as empty. When s-mer hashes tie, a k-mer is
    selected if any minimum is its first or last s-mer. Null and duplicate ids pass through, empty input returns no
    rows, and other columns are ignored.
    """
    return docs.select(
        "doc_id", encode_fingerprint(syncmers.anchors(col("text"))).alias("fingerprint")
    )
