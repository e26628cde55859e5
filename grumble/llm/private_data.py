"""Find and mask personal data in texts.

One automaton pass over a text finds anchors: at-signs, plus signs, digits, URL schemes and words
such as ``token`` or ``passport`` that announce an identifier. At each anchor a small parser
expands to the boundaries of the address or number and validates it, so the rest of the text is
never looked at by a pattern.

Kinds: email, ip, card, phone; and three kinds that only a cue reveals: ``login`` (user part of a
URL), ``secret`` (value after a word like token) and ``account`` (value after a word like iban).
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "account")
#: Words that announce an identifier, by the kind of what follows.
CUES = {
    "secret": ("token", "password", "passwd", "secret", "api_key", "apikey", "access_key"),
    "account": ("iban", "account", "passport", "ssn", "tax id", "tax ID", "Tax ID"),
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/@\"'<>]+)@[A-Za-z0-9]")
#: Between a cue and its value: "number" or the like, then a sign or "is".
_LINK = re.compile(
    r"(?-i:(?![a-z]))[\"']?\s{0,3}(?:(?:(?:number|num|no|nr)\b\.?|#)\s{0,3})?(?:(?P<sign>[:=]|=>)|is\b)?\s{0,3}", re.IGNORECASE)
_QUOTED = re.compile(r"([\"'`])((?:(?!\1)[^\\\n]|\\.)+)\1")
_UNQUOTED = re.compile(r"[\"'`]?([^\s\"'`]\S*)")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")
_SSN = re.compile(r"([0-9]{3})([ -]?)([0-9]{2})\2([0-9]{4})(?![0-9])")
#: A word with a digit in it, and groups of digits after it.
_NUMBER = re.compile(r"(?=[A-Za-z_-]*[0-9])[A-Za-z0-9][A-Za-z0-9_-]*(?:[ ./][0-9]+(?:-[0-9A-Za-z])?(?![A-Za-z0-9]))*")
_LUHN = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

Span = tuple[str, int, int]


@functools.cache
def _automaton():
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for sign in "0123456789":
        anchors.add_word(sign, ("digit", 1))
    anchors.add_word("@", ("email", 1))
    anchors.add_word("+", ("phone", 1))
    anchors.add_word("://", ("login", 3))
    for kind, words in CUES.items():
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                anchors.add_word(form, (kind, len(form)))
    anchors.make_automaton()
    return anchors


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(_LUHN[int(x)] for x in even)) % 10 == 0


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _addresses(text: str, start: int) -> tuple[list[Span], int]:
    """Network addresses in the run of dotted numbers at ``start``, and the run's end."""
    run = _DOTTED.match(text, start)
    parts = run[0].split(".")
    found = []
    for i in range(0, len(parts) - 3, 4):
        end = start + len(".".join(parts[i : i + 4]))
        if all(map(_is_byte, parts[i : i + 4])):
            found.append(("ip", start, end))
        start = end + 1
    return found, run.end()


def _secret(text: str, at: int, announced: bool) -> tuple[int, int] | None:
    """A secret up to its closing quote, or else up to white space. Without quotes it must hold a
    digit, and be 8 signs long unless a colon or equals sign announced it: other words are prose."""
    if (value := _QUOTED.match(text, at)) and (announced or any(map(str.isdigit, value[2]))):
        return value.span(2)
    value = _UNQUOTED.match(text, at)
    if value and len(value[1]) >= (4 if announced else 8) and any(map(str.isdigit, value[1])):
        return value.start(1), value.start(1) + len(value[1].rstrip("\"'`.,;:)]}"))
    return None


def _iban(text: str, at: int) -> tuple[int, int] | None:
    """An international bank account number, in groups or not, whose check digits are right."""
    run = _IBAN.match(text, at)
    end = run.end() if run else at
    while end - at >= 15:
        if not text[end : end + 1].isalnum():
            signs = text[at:end].replace(" ", "").replace("-", "")
            if len(signs) >= 15 and int("".join(str(int(x, 36)) for x in signs[4:] + signs[:4])) % 97 == 1:
                return at, end
        end -= 1
        while text[end - 1] in " -":
            end -= 1
    return None


def _ssn(text: str, at: int) -> tuple[int, int] | None:
    """A social security number; no part of one is all zeros."""
    value = _SSN.match(text, at)
    return value.span() if value and all(int(value[x]) for x in (1, 3, 4)) else None


def _number(text: str, at: int) -> tuple[int, int] | None:
    """An account, passport or tax number: an IBAN, or 6 signs with 4 digits, or 8 with any."""
    if _IBAN.match(text, at) and (found := _iban(text, at)):
        return found
    value = _NUMBER.match(text, at)
    signs = sum(map(str.isalnum, value[0])) if value else 0
    return value.span() if signs >= 8 or signs >= 6 and sum(map(str.isdigit, value[0])) >= 4 else None


def _announced(text: str, cue: str, kind: str, at: int) -> tuple[int, int] | None:
    """The identifier that the cue ending at ``at`` announces."""
    link = _LINK.match(text, at)
    if not link:
        return None
    if kind == "secret":
        return _secret(text, link.end(), bool(link["sign"]))
    at = link.end() + (text[link.end() : link.end() + 1] in ("'", '"'))
    return {"iban": _iban, "ssn": _ssn}.get(cue.lower(), _number)(text, at)


def find_spans(text: str | None) -> list[Span]:
    """All (kind, start, end) of a text in code points, end exclusive, by start and then in the
    order of KINDS. Spans of one kind never overlap; where candidates of one kind meet, the
    leftmost wins. Null and empty texts hold none."""
    if not text:
        return []
    found: list[Span] = []
    done = dict.fromkeys(("email", "ip", "card", "phone", "login", "secret", "account"), 0)
    for last, (anchor, length) in _automaton().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["ip"]:
                spans, done["ip"] = _addresses(text, at)
                found += spans
            if at >= done["card"]:
                run = _CARD.match(text, at)
                done["card"] = run.end() if run else at + 1
                if run and run.end() - at >= 14:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                        found.append(("card", at, run.end()))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at)):
                done["email"] = domain.end()
                found.append(("email", start, domain.end()))
        elif anchor == "phone":
            if number := _PHONE.match(text, at):
                if 10 <= sum(map(str.isdigit, number[0])) <= 15:
                    found.append(("phone", at, number.end()))
        elif anchor == "login":
            if (user := _LOGIN.match(text, at)) and at >= done["login"]:
                done["login"] = user.end(1)
                found.append(("login", user.start(1), user.end(1)))
        elif at >= done[anchor] and (at == 0 or not text[at - 1].isalnum()):
            if value := _announced(text, text[at : last + 1], anchor, last + 1):
                done[anchor] = value[1]
                found.append((anchor, *value))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_FOUND = T.StructType(
    [T.StructField(f"n_{x}", T.LongType()) for x in BASE_KINDS]
    + [T.StructField(x, T.StringType()) for x in ("base", "spans")])


@F.pandas_udf(_FOUND)
def _spans(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = find_spans(text)
        base = [x for x in spans if x[0] in BASE_KINDS]
        rows.append((*(sum(x[0] == kind for x in base) for kind in BASE_KINDS), _listed(base), _listed(spans)))
    return pd.DataFrame(rows, columns=_FOUND.names)


def private_spans(text: str | Column) -> Column:
    """A struct of the text's findings: the number of each base kind (n_email, n_ip, n_card,
    n_phone), and as ``kind:start:end`` joined by commas the spans of these kinds (base) and of
    all kinds (spans)."""
    return _spans(text)


def mask_spans(text: str | None) -> str | None:
    """The text with every finding replaced by its kind in brackets; overlapping findings are
    replaced as one, named after the first."""
    kept, end = [], 0
    for kind, start, stop in find_spans(text):
        if start >= end:
            kept += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*kept, text[end:]]) if kept else text


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask_spans, na_action="ignore")


def mask_private_data(text: str | Column) -> Column:
    """The text without personal data (see ``mask_spans``); null stays null."""
    return _masked(text)
