"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), in built-in functions only.

A text's k-mers are runs of consecutive words, and each repeat of one is numbered, which makes it a
different element. Every entry of the fingerprint selects the few elements with the least hash, puts
them in the order of the text, and hashes that tuple. Two texts agree in an entry only if they share
those elements in the same order, so likeness falls with edit distance even where the sets are equal.

Text without white space, such as Chinese, has no such words, so a long run counts character by character.

Instead of hashing every element once per entry, one hash deals it to an entry and ranks it there.
A short text is dealt again, at a worse rank each time, until all entries are well supplied.

Elements are packed into bigints with their position in the low bits, so that plain sorts do the work.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.corpus import bind_once, text_or_empty

_POSITION_BITS = 28
_POSITION_MASK = 2**_POSITION_BITS - 1
_HEX_DIGITS = 4
# A whole run of up to 32 characters between white space, or else one character.
_WORD_PATTERN = r"(?<!\S)\S{1,32}+(?!\S)|\S"
# Elements dealt for each one that is selected.
_OVERSAMPLING_FACTOR = 4


def _is_same_kmer(one: Column, other: Column) -> Column:
    return F.shiftright(one.bitwiseXOR(other), _POSITION_BITS) == 0


def _rehash_repeated_kmers(ranked: Column) -> Column:
    """Mix each repeat's occurrence number into its hash. Equal k-mers are adjacent, in text order."""
    steps = F.array(*(F.lit(2**bit) for bit in reversed(range(_POSITION_BITS))))

    def number(element: Column, at: Column) -> Column:
        def further(back: Column, step: Column) -> Column:
            repeats = (back + step <= at) & _is_same_kmer(
                F.get(ranked, at - back - step), element
            )
            return F.when(repeats, back + step).otherwise(back)

        occurrence = F.shiftleft(
            F.xxhash64(F.aggregate(steps, F.lit(0), further)), _POSITION_BITS
        )
        return F.when(
            _is_same_kmer(F.get(ranked, at - 1), element),
            element.bitwiseXOR(occurrence),
        ).otherwise(element)

    return F.transform(ranked, number)


@dataclass(frozen=True)
class OrderMinHash:
    """``entries`` tuples of ``tuple_size`` k-mers of ``words`` words. ``entries`` is a power of two."""

    words: int = 5
    tuple_size: int = 2
    entries: int = 64

    def __post_init__(self):
        if (
            self.entries & (self.entries - 1)
            or not 1 <= self.entries * self.tuple_size <= 1024
            or self.words < 1
        ):
            raise ValueError(
                "entries must be a power of two, and select at most 1024 k-mers in all"
            )

    @property
    def _entry_shift(self) -> int:
        return 64 - self.entries.bit_length()

    def _kmers(self, words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - self.words, F.lit(0)))
        return F.transform(
            starts,
            lambda at: F.xxhash64(
                *(F.get(words, at + step) for step in range(self.words))
            ),
        )

    def _dealt(self, elements: Column) -> Column:
        """Packed entry, deal, rank and position, sorted. Fillers of the worst rank complete every entry."""
        deal_shift = self._entry_shift - (self.entries - 1).bit_length()

        def deal(number: Column) -> Column:
            def pack(element: Column) -> Column:
                # An odd stride takes an element to another entry in every deal.
                identity = F.shiftright(element, _POSITION_BITS)
                entry = (
                    identity + number * F.shiftright(element, 48).bitwiseOR(1)
                ).bitwiseAND(self.entries - 1)
                rank = F.xxhash64(identity, number).bitwiseAND(
                    2**deal_shift - 1 - _POSITION_MASK
                )
                place = F.shiftleft(entry * self.entries + number, deal_shift)
                return place.bitwiseOR(rank).bitwiseOR(
                    element.bitwiseAND(_POSITION_MASK)
                )

            return F.transform(elements, pack)

        needed = F.least(
            F.ceil(
                _OVERSAMPLING_FACTOR * self.entries * self.tuple_size / F.size(elements)
            ),
            F.lit(self.entries),
        )
        deals = F.transform(F.sequence(F.lit(0).cast("long"), needed - 1), deal)
        fillers = [
            ((entry + 1) << self._entry_shift) - 1 for entry in range(self.entries)
        ] * self.tuple_size
        return F.sort_array(
            F.concat(
                F.flatten(deals),
                F.expr(f"array({', '.join(f'{x}L' for x in fillers)})"),
            )
        )

    def _selected(self, dealt: Column) -> Column:
        """The positions of each entry's least elements, one entry after the other."""

        def is_least(element: Column, at: Column) -> Column:
            earlier = F.get(dealt, at - self.tuple_size)
            return earlier.isNull() | (
                F.shiftright(earlier.bitwiseXOR(element), self._entry_shift) != 0
            )

        return F.transform(
            F.filter(dealt, is_least),
            lambda element: element.bitwiseAND(_POSITION_MASK).cast("int"),
        )

    def _hashed_tuples(self, kmers: Column, selected: Column) -> Column:
        def entry(first: Column) -> Column:
            in_text_order = F.sort_array(
                F.array(*(selected[first + step] for step in range(self.tuple_size)))
            )
            hashed = F.xxhash64(
                first,
                F.transform(in_text_order, lambda position: F.get(kmers, position)),
            )
            return F.lpad(
                F.hex(hashed.bitwiseAND(16**_HEX_DIGITS - 1)), _HEX_DIGITS, "0"
            )

        firsts = F.sequence(
            F.lit(0),
            F.lit((self.entries - 1) * self.tuple_size),
            F.lit(self.tuple_size),
        )
        return F.lower(F.array_join(F.transform(firsts, entry), ""))

    def fingerprint(self, text: Column) -> Column:
        """Hex digits. Words are separated by white space, and a text of fewer than ``words`` is one k-mer.

        Each character of a run of over 32 is a word of its own.
        """

        def of_kmers(kmers: Column) -> Column:
            placed = F.transform(
                kmers, lambda kmer, at: F.shiftleft(kmer, _POSITION_BITS).bitwiseOR(at)
            )
            selected = bind_once(
                bind_once(
                    bind_once(F.sort_array(placed), _rehash_repeated_kmers), self._dealt
                ),
                self._selected,
            )
            return bind_once(
                selected, lambda positions: self._hashed_tuples(kmers, positions)
            )

        words = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0
        )
        return bind_once(bind_once(words, self._kmers), of_kmers)

    def likeness(self, one: Column, other: Column) -> Column:
        """The share of entries in which two fingerprint columns agree; null if either is null."""
        starts = F.sequence(
            F.lit(1), F.lit(self.entries * _HEX_DIGITS), F.lit(_HEX_DIGITS)
        )

        def add(count: Column, at: Column) -> Column:
            return count + (
                F.substring(one, at, _HEX_DIGITS) == F.substring(other, at, _HEX_DIGITS)
            ).cast("int")

        return F.aggregate(starts, F.lit(0), add) / self.entries


def add_fingerprints(
    documents: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add the fingerprint of each whole text, however long.

    Null, empty and blank texts share one fingerprint. Rows don't affect each other, so equal texts get
    equal fingerprints and nothing is shuffled. Clashing columns and empty tables follow the package's rules.
    """
    return documents.withColumn(name, method.fingerprint(text_or_empty(text)))
