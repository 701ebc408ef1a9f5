"""Compact MinHash fingerprints for estimating the Jaccard similarity of texts.

Each word shingle is hashed once; the hash selects a bin, and each bin keeps its minimum (Li, Owen
and Zhang, "One Permutation Hashing", 2012). An empty bin probes other bins, in an order that
depends only on its own index, until it finds a non-empty one (Shrivastava, "Optimal Densification
for Fast and Accurate Minwise Hashing", 2017). Only the lowest bits of each bin are stored (Li and
König, "b-Bit Minwise Hashing", 2010).

The whole computation is one SQL expression per row, with no Python UDF, explode or shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import each, identifier, filter_array, let

_HASH_BITS = 62
_DIRECT_PROBES = 24


@dataclass(frozen=True)
class Fingerprinter:
    """SQL builder for fingerprints with `bins` bins, `bits` per bin and `words` per shingle."""

    words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins.bit_count() != 1
            or self.bins < 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins a power of two from 64."
            )

    def fingerprint(self, text: str) -> str:
        """Return the bit-packed fingerprint of the expression `text` as an array of bigint."""
        words = rf"array_remove(split(lower(coalesce({text}, '')), '\\s+'), '')"
        hashes = let(
            each(words, lambda word: f"xxhash64({word})"), self._shingle_hashes
        )
        return let(let(self._bin_minima(hashes), self._densified), self._packed)

    def likeness(self, left: str, right: str) -> str:
        """Estimate the Jaccard similarity, from 0 to 1, of two texts from their fingerprints.

        Corrects for bins with different minima colliding with probability 1 / 2 ** bits.
        """
        lowest_bits = sum(1 << offset for offset in range(0, 64, self.bits))
        mask = int.from_bytes(lowest_bits.to_bytes(8), signed=True)
        any_bit_differs = " | ".join(
            f"shiftrightunsigned(_a ^ _b, {bit})" for bit in range(self.bits)
        )
        mismatch_counts = f"zip_with({left}, {right}, (_a, _b) -> bit_count(({any_bit_differs}) & {mask}L))"
        mismatch_rate = f"aggregate({mismatch_counts}, 0, (_sum, _count) -> _sum + _count) / {self.bins}"
        return let(
            f"1 - {mismatch_rate} / {1 - 0.5**self.bits}D",
            lambda x: f"IF({x} < 0, 0D, {x})",
        )

    def _shingle_hashes(self, word_hashes: str) -> str:
        def hash_shingle(start: str) -> str:
            shingle_words = ", ".join(
                f"get({word_hashes}, {start} + {offset})"
                for offset in range(self.words)
            )
            return f"shiftrightunsigned(xxhash64({shingle_words}), {64 - _HASH_BITS})"

        return each(
            f"sequence(0, greatest(size({word_hashes}) - {self.words}, 0))",
            hash_shingle,
        )

    def _bin_minima(self, hashes: str) -> str:
        """Return each bin's minimum hash, or null if empty. A hash's leading bits select its bin."""
        shift = _HASH_BITS - (self.bins - 1).bit_length()
        max_in_bin = (1 << shift) - 1
        # Add each bin's maximum possible hash as a sentinel so every bin appears after sorting.
        sentinels = (
            f"sequence({max_in_bin}L, {(1 << _HASH_BITS) - 1}L, {max_in_bin + 1}L)"
        )

        def take_first_per_bin(sorted_hashes: str) -> str:
            def is_first_in_bin(value: str, index: str) -> str:
                return f"{index} = 0 OR shiftright({value} ^ get({sorted_hashes}, {index} - 1), {shift}) > 0"

            return filter_array(sorted_hashes, is_first_in_bin)

        minima = let(f"sort_array(concat({hashes}, {sentinels}))", take_first_per_bin)
        return each(
            minima, lambda x: f"IF(({x} & {max_in_bin}L) = {max_in_bin}L, NULL, {x})"
        )

    def _densified(self, minima: str) -> str:
        def fill_empty_bins(non_empty_bins: str) -> str:
            def densify_bin(bin_min: str, bin_index: str) -> str:
                probes = ", ".join(
                    f"{minima}[hash({bin_index}, {attempt}) & {self.bins - 1}]"
                    for attempt in range(_DIRECT_PROBES)
                )
                # Further probing is equivalent to taking the first non-empty bin in a random order.
                ranked_bins = each(
                    non_empty_bins,
                    lambda x: f"xxhash64({bin_index}, {x}) & {-self.bins}L | {x}",
                )
                fallback = (
                    f"{minima}[CAST(array_min({ranked_bins}) & {self.bins - 1} AS int)]"
                )
                # Salt with the bin index so bins that copy the same value collide independently.
                return (
                    f"xxhash64(coalesce({bin_min}, {probes}, {fallback}), {bin_index})"
                )

            return each(minima, densify_bin)

        bin_indices = f"sequence(0, {self.bins - 1})"
        return let(
            filter_array(
                bin_indices, lambda bin_index: f"{minima}[{bin_index}] IS NOT NULL"
            ),
            fill_empty_bins,
        )

    def _packed(self, values: str) -> str:
        bins_per_word = 64 // self.bits
        mask = (1 << self.bits) - 1
        append_bits = (
            f"(_word, _value) -> shiftleft(_word, {self.bits}) | (_value & {mask})"
        )
        return each(
            f"sequence(1, {self.bins}, {bins_per_word})",
            lambda start: f"aggregate(slice({values}, {start}, {bins_per_word}), 0L, {append_bits})",
        )


def with_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add or replace the column `name` with the fingerprint of each row's full `text`.

    Text is lowercased and split on ASCII whitespace. A text shorter than a shingle counts as one
    shingle, so null, empty and blank texts share a fingerprint. Rows are processed independently:
    identical texts get identical fingerprints, and duplicate rows and other columns are preserved.
    An empty input returns an empty DataFrame.
    """
    return docs.withColumn(name, expr(fingerprinter.fingerprint(identifier(text))))


def to_hex(fingerprint: str) -> str:
    """Format the expression `fingerprint` as a lowercase hexadecimal string."""
    hex_words = each(fingerprint, lambda word: f"lpad(hex({word}), 16, '0')")
    return f"lower(array_join({hex_words}, ''))"
