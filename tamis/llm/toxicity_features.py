"""Dense features for toxicity classification, computed from the text alone."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamis.llm.arrays import to_binary_array, sizes_to_offsets, offsets_to_segment_ids
from tamis.llm.texts import to_text_buffer, dictionary_encode_words, split_words

# Common English insults and swear words. Other languages and slang are learned from the labels.
INSULTS = """
    asshole bastard bitch bullshit clown coward creep cretin dickhead disgusting dumb dumbass
    filth fool freak fuck fucker fucking garbage idiot idiotic idiots imbecile jerk loser losers
    moron morons pathetic prick scum scumbag shit slut stupid trash ugly useless vermin whore
    worthless
""".split()
# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú usted ustedes vosotros eres
""".split()
# Words are matched by stem: a prefix of one of these lengths, taken after appending a space.
STEM_LENGTHS = range(3, 10)

FEATURE_NAMES = """
    insult_density lexicon_density n_hits n_distinct_hits strongest_hit strength_of_hits
    second_person_density second_person_proximity capitals_rate shouted_rate punctuation_rate
    exclamation_rate obfuscation_rate
""".split()

_SEPARATORS = b',;:?()[]{}<>"/|'
_SEPARATORS_AS_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")


class Lexicon(NamedTuple):
    """Stems and their strengths from 0 to 1, with one column per lexicon version."""

    stems: list[str]
    strengths: np.ndarray


class NormalizedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    `which` maps each word to its distinct spelling, and `bounds` holds the per-text word offsets.
    The other fields hold the normalized form and flags of each spelling.
    """

    which: np.ndarray
    bounds: np.ndarray
    plain: pa.Array
    shouted: np.ndarray
    obfuscated: np.ndarray


def normalize_words(column: pa.Array) -> NormalizedWords:
    """Lowercase words, strip punctuation, and undo obfuscation such as `1d10t` and `i.d.i.o.t`."""
    words = split_words(to_text_buffer(column, _SEPARATORS_AS_SPACES))
    encoded = dictionary_encode_words(words)
    trimmed = pc.ascii_rtrim(encoded.dictionary.view(pa.string()), string.punctuation)
    trimmed = pc.ascii_ltrim(
        trimmed, string.punctuation.replace("$", "").replace("@", "")
    )
    lower = pc.utf8_lower(trimmed)
    normalized = to_binary_array(*to_text_buffer(lower, _LEETSPEAK_TABLE)).view(
        pa.string()
    )
    for filler in ".*_":
        normalized = pc.replace_substring(normalized, filler, "")
    is_obfuscated = pc.and_(pc.utf8_is_lower(lower), pc.not_equal(normalized, lower))
    is_all_caps = pc.and_(
        pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 2)
    )
    normalized = pc.if_else(is_obfuscated, normalized, lower)
    return NormalizedWords(
        encoded.indices.to_numpy(),
        words.bounds,
        normalized,
        np.asarray(is_all_caps),
        np.asarray(is_obfuscated),
    )


def extract_features(
    column: pa.Array, versions: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` values per text, using that text's lexicon version."""
    word_ids, offsets, vocab, is_all_caps, is_obfuscated = normalize_words(column)
    n_texts = len(column)
    text_ids = offsets_to_segment_ids(offsets)
    n_words = np.maximum(np.diff(offsets), 1)

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(vocab, pa.array(word_list)))

    def rate_per_text(mask: np.ndarray) -> np.ndarray:
        return _count_per_text(mask.take(word_ids), offsets) / n_words

    def max_per_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(n_texts)
        np.maximum.at(maxima, text_indices, values)
        return maxima

    is_insult = is_in(INSULTS)
    is_second_person = is_in(SECOND_PERSON_WORDS)
    strengths = _lookup_word_strengths(vocab, lexicon)
    strengths[is_insult] = 1
    hits = np.flatnonzero(strengths.any(axis=1).take(word_ids))
    hits = hits[strengths[word_ids[hits], versions[text_ids[hits]]] > 0]
    distinct_hits = hits[
        np.unique(text_ids[hits] << 32 | word_ids[hits], return_index=True)[1]
    ]
    hit_strengths = strengths[
        word_ids[distinct_hits], versions[text_ids[distinct_hits]]
    ]
    n_hits = np.bincount(text_ids[hits], minlength=n_texts)

    data, byte_offsets = to_text_buffer(column)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    is_punctuation = np.isin(np.arange(256), list(string.punctuation.encode()))
    features = {
        "insult_density": rate_per_text(is_insult),
        "lexicon_density": n_hits / n_words,
        "n_hits": n_hits,
        "n_distinct_hits": np.bincount(text_ids[distinct_hits], minlength=n_texts),
        "strongest_hit": max_per_text(text_ids[distinct_hits], hit_strengths),
        "strength_of_hits": np.bincount(
            text_ids[distinct_hits], hit_strengths**4, n_texts
        ),
        "second_person_density": rate_per_text(is_second_person),
        "second_person_proximity": max_per_text(
            text_ids[hits],
            _inverse_distance_to_nearest(
                hits, np.flatnonzero(is_second_person.take(word_ids)), text_ids
            ),
        ),
        "capitals_rate": _count_per_text(
            (data >= ord("A")) & (data <= ord("Z")), byte_offsets
        )
        / n_bytes,
        "shouted_rate": rate_per_text(is_all_caps),
        "punctuation_rate": _count_per_text(is_punctuation[data], byte_offsets)
        / n_bytes,
        "exclamation_rate": _count_per_text(data == ord("!"), byte_offsets) / n_words,
        "obfuscation_rate": rate_per_text(is_obfuscated),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def distinct_words(column: pa.Array) -> pa.Array:
    """Return the distinct normalized words of each text."""
    word_ids, offsets, vocab, *_ = normalize_words(column)
    vocab = vocab.dictionary_encode()
    pairs = np.unique(
        offsets_to_segment_ids(offsets) << 32 | vocab.indices.to_numpy()[word_ids],
        return_counts=True,
    )[0]
    sizes = np.bincount(pairs >> 32, minlength=len(column))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), vocab.dictionary.take(pairs.astype("u4"))
    )


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _lookup_word_strengths(words: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the maximum strength among each word's stems, for every lexicon version."""
    padded_words = pc.binary_join_element_wise(words, " ", "")
    stems = pa.array(lexicon.stems, pa.string())
    strengths = np.zeros((len(words), lexicon.strengths.shape[1]))
    min_length = STEM_LENGTHS[0]
    prefixes = (
        pc.utf8_slice_codeunits(values, 0, min_length)
        for values in (padded_words, stems)
    )
    candidates = np.flatnonzero(pc.is_in(*prefixes))
    for length in STEM_LENGTHS:
        stem_indices = pc.index_in(
            pc.utf8_slice_codeunits(padded_words.take(candidates), 0, length), stems
        )
        matched = candidates[np.asarray(stem_indices.is_valid())]
        stem_strengths = lexicon.strengths[stem_indices.drop_null().to_numpy()]
        strengths[matched] = np.maximum(strengths[matched], stem_strengths)
    return strengths


def _inverse_distance_to_nearest(
    hits: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse distance to the nearest target in the same text, or 0 if none."""
    if not len(targets):
        return np.zeros(len(hits))
    next_indices = np.searchsorted(targets, hits)
    nearest = targets[np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)]
    return (
        (text_ids[nearest] == text_ids[hits]) / np.maximum(np.abs(nearest - hits), 1)
    ).max(axis=0)
