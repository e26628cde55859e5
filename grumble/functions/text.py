"""Text helpers: tokenizing, ASCII folding and Porter stemming.

Tokenizing is a pure column expression. Folding and stemming need per-string Python logic, so
they run as Arrow-batched pandas UDFs; each distinct word of a batch is stemmed only once.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle

    # Ship this module's functions to Python workers by value, so executors need not have the
    # package installed for the UDFs below to run.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# The English stop-word list of the NLTK corpus, in its published order. Tokens only ever hold
# letters, so the entries with apostrophes never match; they are kept to keep the list whole.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself "
    "yourselves he him his himself she she's her hers herself it it's its itself they them their "
    "theirs themselves what which who whom this that that'll these those am is are was were be "
    "been being have has had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before after above below "
    "to from up down in out on off over under again further then once here there when where why "
    "how all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don don't should should've now d ll m o re ve y ain aren aren't "
    "couldn couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't haven haven't isn isn't ma "
    "mightn mightn't mustn mustn't needn needn't shan shan't shouldn shouldn't wasn wasn't weren "
    "weren't won won't wouldn wouldn't"
).split()


def tokens(text: Column, stop: Iterable[str] | None = ENGLISH_STOP_WORDS) -> Column:
    """Lower-case letter runs of a text, markup removed; order and repeats kept.

    Every tag ('<' to the nearest following '>') becomes a space, then every character outside
    A-Z and a-z; the rest is split on spaces, lower-cased and filtered by ``stop``. Null, empty
    or blank text gives an empty list.
    """
    no_tags = F.regexp_replace(F.coalesce(text, F.lit("")), "<[^>]*>", " ")
    letters = F.lower(F.regexp_replace(no_tags, "[^A-Za-z]+", " "))
    words = F.filter(F.split(F.trim(letters), " "), lambda w: w != "")
    stop = list(stop or [])
    if stop:
        words = F.filter(words, lambda w: ~w.isin(stop))
    return words


def _fold(value: str | None) -> str:
    if value is None:
        return ""
    decomposed = unicodedata.normalize("NFKD", value)
    return decomposed.encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(_fold, na_action="ignore")


def fold_ascii(text: Column) -> Column:
    """NFKD decomposition with every non-ASCII code point removed; null gives ''. Only texts that
    hold such code points leave the JVM."""
    other = F.when(F.octet_length(text) != F.length(text), text)
    return F.coalesce(_folded(other), text, F.lit(""))


# ---------------------------------------------------------------------------------------------
# Porter (1980) suffix stripping, as published in "An algorithm for suffix stripping".

_VOWELS = frozenset("aeiou")


def _is_consonant(word: str, i: int) -> bool:
    if word[i] != "y":
        return word[i] not in _VOWELS
    first = i  # of a run of y, every other one is a consonant
    while first and word[first - 1] == "y":
        first -= 1
    return (i - first) % 2 == (0 if first == 0 or word[first - 1] in _VOWELS else 1)


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m = 0
    i = 0
    n = len(stem)
    while i < n and _is_consonant(stem, i):
        i += 1
    while i < n:
        while i < n and not _is_consonant(stem, i):
            i += 1
        if i >= n:
            break
        while i < n and _is_consonant(stem, i):
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _cvc(word: str) -> bool:
    n = len(word)
    if n < 3:
        return False
    if not (_is_consonant(word, n - 3) and not _is_consonant(word, n - 2)
            and _is_consonant(word, n - 1)):
        return False
    return word[-1] not in "wxy"


def _apply_rules(word: str, rules: list[tuple[str, str]], min_m: int) -> str:
    """Replace the longest matching suffix when the stem's measure exceeds ``min_m``."""
    for suffix, replacement in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            if _measure(stem) > min_m:
                return stem + replacement
            return word
    return word


# Suffix rules of steps 2 and 3, longest first within a shared ending.
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest_first(rules):
    return sorted(rules, key=lambda r: -len(r[0] if isinstance(r, tuple) else r))


_STEP2_SORTED = _longest_first(_STEP2)
_STEP3_SORTED = _longest_first(_STEP3)
_STEP4_SORTED = _longest_first(_STEP4)


def porter_stem(word: str | None) -> str | None:
    """The Porter (1980) stem of a lower-case word; words of one or two letters are kept."""
    if word is None or len(word) <= 2:
        return word
    w = word
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w = w[:-2]
        extra = True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w = w[:-3]
        extra = True
    if extra:
        if w.endswith(("at", "bl", "iz")):
            w = w + "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w = w + "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _apply_rules(w, _STEP2_SORTED, 0)
    w = _apply_rules(w, _STEP3_SORTED, 0)
    # Step 4
    for suffix in _STEP4_SORTED:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
                w = stem
            break
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


@F.pandas_udf(T.StringType())
def porter_stem_udf(words: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`porter_stem` for a column of distinct terms."""
    return words.map(porter_stem)


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Every token of each list replaced by its stem; each distinct word of a batch is stemmed
    once."""
    stems = {word: porter_stem(word) for word in set().union(*tokens)}
    return tokens.map(lambda words: [stems[word] for word in words])


# Frequent words of reviews that are neither nouns nor adjectives.
OTHER_WORDS = (
    "also although among anyone anything around away back could else even ever every would might "
    "must shall may much many really quite rather still yet however maybe perhaps never always "
    "often sometimes usually already almost enough"
).split()
IRREGULAR_VERB_FORMS = (
    "got gotten went gone came made took taken said saw seen told thought knew known gave given "
    "brought ate eaten felt found kept left paid sat spent understood wrote written began begun "
    "chose chosen forgot forgotten"
).split()
VERBS = (
    "get go come make take say see seem tell think want know give ask try use put let bring eat "
    "arrive recommend spill receive decide expect enjoy apologize ignore refuse include suggest "
    "explain forget choose begin become happen deserve disappoint understand write sit spend pay "
    "keep find feel believe realize remember manage avoid agree"
).split()


def verb_forms(verb: str) -> set[str]:
    """The regular forms of a verb: enjoy, enjoys, enjoyed, enjoying."""
    if verb.endswith("e") and not verb.endswith("ee"):
        return {verb, verb + "s", verb + "d", verb[:-1] + "ing"}
    if verb.endswith("y") and verb[-2] not in _VOWELS:
        return {verb, verb[:-1] + "ies", verb[:-1] + "ied", verb + "ing"}
    double = verb + verb[-1] if _cvc(verb) else verb
    return {verb, verb + "s", verb + "es", verb + "ed", verb + "ing", double + "ed", double + "ing"}


def content_tokens(tokens: Column) -> Column:
    """The nouns and adjectives among lower-case tokens: what is left without stop words, the
    verbs above in all forms, the other words above, and adverbs in -ly."""
    drop = {*ENGLISH_STOP_WORDS, *OTHER_WORDS, *IRREGULAR_VERB_FORMS}.union(*map(verb_forms, VERBS))
    return F.filter(tokens, lambda w: ~w.isin(sorted(drop)) & ~(w.endswith("ly") & (F.length(w) > 4)))
