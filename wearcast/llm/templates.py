"""Normalise texts into canonical templates: tokens with numbers, names and units replaced by typed placeholders."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash

from wearcast.llm import arrays

# Words treated as numbers regardless of context.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he him his himself she her hers herself"
# Words that can precede a unit in place of a number.
UNIT_CUES = "each every many per"
# Words treated as units when they follow a number or a cue word.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles acre acres hectare hectares
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph degree degrees percent w kw kwh watt watts volt volts kb mb gb tb
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
"""
# Common sentence-initial words, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate each every find for from given he her his how i if in is it on
    one she since so solve suppose that the their then there these they this to we what when where which while who why
    with you
"""
NUMBER, NAME, UNIT, PRONOUN = arrays.mix64(np.arange(1, 5))
_OTHER, _LETTER, _DIGIT = range(3)
_PIECE_CHARS = 2**18


@dataclass(frozen=True)
class TokenBatch:
    """The tokens of several texts, concatenated into flat arrays.

    Attributes:
        symbols: each token's match key, either its own hash or a placeholder.
        values: same as ``symbols``, except that a *slot* holds the hash of the original number, name or unit.
        is_word: whether the token is neither a placeholder nor a number.
        text_no: the index of the text that each token belongs to.
        bounds: each token's start index in the plain tokens, followed by the total number of plain tokens.
        counts: the number of tokens in each text.
    """

    symbols: np.ndarray
    values: np.ndarray
    is_word: np.ndarray
    text_no: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first token."""
        return np.cumsum(self.counts) - self.counts

    def n_words(self, starts: np.ndarray, width: int) -> np.ndarray:
        return self.is_word[starts[:, None] + np.arange(width)].sum(axis=1)

    def roles(self) -> np.ndarray:
        """Label-encode the slot values of each text in order of first appearance. Other tokens get -1."""
        codes = np.full(len(self.values), -1)
        is_slot = self.symbols != self.values
        for start, count in zip(self.firsts, self.counts):
            slots = start + np.flatnonzero(is_slot[start : start + count])
            codes[slots] = pd.factorize(self.values[slots])[0]
        return codes

    def identities(self) -> np.ndarray:
        """Return a hash per text that is invariant to consistent slot substitutions of the same token length."""
        columns = [self.symbols.view(np.int64), self.roles(), np.diff(self.bounds)]
        signatures = np.split(np.column_stack(columns), self.firsts[1:])
        return np.array(
            [xxhash.xxh3_64_intdigest(sig.tobytes()) for sig in signatures], np.uint64
        ).view(np.int64)


class TemplateBatch:
    """The plain and canonical tokenisations of a batch of texts. Both discard case and punctuation.

    Attributes:
        plain: one token per run of letters and per numeric literal.
        canonical: the plain tokens with each number, name, unit and pronoun collapsed into a single placeholder.
            For example, "twenty-five", "3/4", "Mary Jane" and "km/h" each become one token.
    """

    def __init__(self, texts: Sequence[str]):
        starts, values, is_numeral, is_capitalised, separators = map(
            np.concatenate, zip(*_tokenise_in_chunks("\n".join(texts)))
        )
        text_no = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), starts, side="right"
        )
        symbols = _with_placeholders(
            values, text_no, is_numeral, is_capitalised, separators
        )
        plain_bounds = np.arange(len(values) + 1)
        counts = np.bincount(text_no, minlength=len(texts))
        self.plain = TokenBatch(
            values, values, symbols != NUMBER, text_no, plain_bounds, counts
        )

        is_joined = np.where(
            is_numeral | (symbols == UNIT),
            _is_one_of(separators, "/:"),
            _is_one_of(separators, " -"),
        )
        span_starts = np.flatnonzero(
            ~is_joined | (symbols == values) | (symbols != np.roll(symbols, 1))
        )
        bounds = np.append(span_starts, len(values))
        counts = np.bincount(text_no[span_starts], minlength=len(texts))
        span_values = np.where(
            symbols[span_starts] == PRONOUN,
            PRONOUN,
            _hash_token_spans(values, symbols == NAME, text_no, bounds),
        )
        self.canonical = TokenBatch(
            symbols[span_starts],
            span_values,
            (symbols == values)[span_starts],
            text_no[span_starts],
            bounds,
            counts,
        )


def _with_placeholders(
    values: np.ndarray,
    text_no: np.ndarray,
    is_numeral: np.ndarray,
    is_capitalised: np.ndarray,
    separators: np.ndarray,
) -> np.ndarray:
    def in_vocabulary(words: str, mask: np.ndarray) -> np.ndarray:
        matches = mask.copy()
        matches[mask] = np.isin(values[mask], _tokenise(words)[1])
        return matches

    def is_preceded_by(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & (np.diff(text_no, prepend=-1) == 0)

    is_number = is_numeral | in_vocabulary(NUMBER_WORDS, ~is_numeral)
    is_unit = in_vocabulary(
        UNITS, is_preceded_by(is_number | in_vocabulary(UNIT_CUES, ~is_numeral))
    )
    is_unit |= in_vocabulary(
        UNITS, is_preceded_by(is_unit) & _is_one_of(separators, "/")
    )
    is_name = is_capitalised & ~in_vocabulary(SENTENCE_STARTERS, is_capitalised)
    placeholder_masks = {
        NUMBER: is_number,
        UNIT: is_unit,
        PRONOUN: in_vocabulary(PRONOUNS, ~is_numeral),
        NAME: is_name,
    }
    return np.select(list(placeholder_masks.values()), list(placeholder_masks), values)


def _hash_token_spans(
    values: np.ndarray, is_name: np.ndarray, text_no: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return one hash for each token span delimited by ``bounds``.

    If a word of a multi-word name also appears on its own in the same text, the name takes the hash of the nearest such
    mention. So "Mary Smith" and a later "Mary" resolve to the same person, while "Mary Smith" and "Tom Smith" do not.
    """
    lengths, n = np.diff(bounds), len(values)
    span_hashes = values[bounds[:-1]]
    multi_token_spans = np.flatnonzero(lengths > 1)
    in_multi_token = np.repeat(lengths > 1, lengths)
    span_ids = np.repeat(multi_token_spans, lengths[multi_token_spans])
    span_hashes[multi_token_spans] = arrays.RollingHash(values[in_multi_token]).of(
        arrays.run_starts(span_ids), lengths[multi_token_spans]
    )

    # Two mention keys differ by less than n if and only if they refer to the same word in the same text.
    name_indices = np.flatnonzero(is_name)
    mention_keys = (
        pd.factorize(values[name_indices] ^ arrays.mix64(text_no[name_indices]))[0]
        * 2
        * n
        + name_indices
    )
    part_keys = mention_keys[in_multi_token[name_indices]]
    span_ids = span_ids[is_name[in_multi_token]]
    standalone_keys = np.concatenate(
        [[-n], np.sort(mention_keys[~in_multi_token[name_indices]]), [2 * n * n]]
    )
    next_indices = np.searchsorted(standalone_keys, part_keys)
    distances = np.minimum(
        standalone_keys[next_indices] - part_keys,
        part_keys - standalone_keys[next_indices - 1],
    )
    nearest = np.lexsort((distances, span_ids))[arrays.run_starts(span_ids)]
    nearest = nearest[distances[nearest] < n]
    span_hashes[span_ids[nearest]] = values[in_multi_token & is_name][nearest]
    return span_hashes


def _is_one_of(code_points: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(code_points, list(map(ord, characters)))


def _tokenise_in_chunks(text: str) -> Iterator[tuple[np.ndarray, ...]]:
    """Tokenise ``text`` in chunks to limit memory use, since ``_tokenise`` allocates several longs per character.

    Chunks are split at spaces, which are always token boundaries.
    """
    start = 0
    while start >= 0:
        # Overlap the previous chunk by one character to determine whether the first token has a separator.
        overlap_start = max(0, start - 1)
        end = text.find(" ", start + _PIECE_CHARS)
        offsets, *rest = _tokenise(text[overlap_start : end if end >= 0 else None])
        first = np.searchsorted(offsets, start - overlap_start)
        yield offsets[first:] + overlap_start, *(column[first:] for column in rest)
        start = end


def _tokenise(text: str) -> tuple[np.ndarray, ...]:
    """Return each token's offset, hash, numeral flag, capitalisation flag and separator.

    The *separator* is the character between the token and the previous one, or 0 if there is more than one.
    """
    code_points = np.frombuffer(f"{text}\n".encode("utf-32-le"), "<u4").astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    characters = [chr(code_point) for code_point in unique_code_points.tolist()]

    def build_lookup(values: Sequence, dtype: type) -> np.ndarray:
        lookup = np.zeros(unique_code_points[-1] + 1, dtype)
        lookup[unique_code_points] = values
        return lookup

    classes = build_lookup([_character_class(char) for char in characters], np.uint8)[
        code_points
    ]
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    classes[
        between_digits[np.isin(code_points[between_digits], (ord("."), ord(",")))]
    ] = _DIGIT
    run_starts = arrays.run_starts(classes)
    is_token = classes[run_starts] != _OTHER
    starts = run_starts[is_token]
    lengths = arrays.run_lengths(run_starts, len(classes))[is_token]

    lowercase_hashes = build_lookup(
        arrays.mix64(np.array([ord(char.lower()[0]) for char in characters])), np.uint64
    )
    is_upper = build_lookup([char.isupper() for char in characters], bool)
    hashes = arrays.mix64(
        arrays.RollingHash(lowercase_hashes[code_points]).of(starts, lengths)
    )
    separators = np.where(
        classes.take(starts - 2, mode="wrap") != _OTHER, code_points[starts - 1], 0
    )
    return (
        starts,
        hashes,
        classes[starts] == _DIGIT,
        is_upper[code_points[starts]] & ~is_upper[code_points[starts + 1]],
        separators,
    )


def _character_class(character: str) -> int:
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _OTHER
    )
