"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, address schemes and the words that announce an identifier. A small
parser for each kind then expands an anchor to the boundaries of the value and
validates it. Text without anchors costs one pass and nothing more.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")
#: Words that announce an account or identity number, matched whole and in any case.
CUES = (
    "iban", "account number", "account no", "customer number", "passport", "social security number", "ssn",
    "kontonummer", "kundennummer", "numéro de compte", "número de cuenta",
)

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_AT_HOST = re.compile(r"[^\s/?#@<>\"']+@[^\s/?#@<>\"']+")
_ACCOUNT = re.compile(r"[ \t]*(?:[:=#][ \t]*)?((?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[A-Z0-9][A-Z0-9-]{4,}[A-Z0-9]))(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for x in ("@", "+", "://", *"0123456789"):
        found.add_word(x, (x, 0))
    for cue in CUES:
        for spelled in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(spelled, ("cue", len(spelled)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind and start; offsets count code points.

    Spans of one kind never overlap. A value that fails validation (a part of an
    IP above 255, a card without its check digit, too few or many digits) is
    passed over as a whole.
    """
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next value of a kind may begin

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans[kind].append((start, end))

    for at, (anchor, length) in _anchors().iter(text):
        if anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in _MAILBOX:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                add("email", start, m.end())
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                add("phone", at, m.end(), 8 <= sum(map(str.isdecimal, m[0])) <= 15)
        elif anchor == "://":
            # An address names a person when it carries a user before its host.
            if at - 2 >= free["address"] and (m := _USER_AT_HOST.match(text, at + 1)):
                start = at - 2
                while start > free["address"] and text[start - 1].isascii() and text[start - 1].isalnum():
                    start -= 1
                if start < at - 2:
                    add("address", start, m.end())
        elif anchor == "cue":
            start = at - length + 1
            alone = start == 0 or not text[start - 1].isalnum()
            if alone and at + 1 >= free["account"] and (m := _ACCOUNT.match(text, at + 1)):
                if sum(map(str.isdecimal, m[1])) >= 4:
                    add("account", *m.span(1))
        else:
            if at >= free["ip"]:
                if m := _IP.match(text, at):
                    add("ip", at, m.end(), all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m.groups()))
                else:  # no later digit of this run can do better
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                add("card", at, m.end(), 16 <= len(digits) <= 19 and luhn(digits))
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: the id and ``spans``, an array of (kind, start, end).

    Whole texts are searched. A null or empty text has no spans; other columns
    are not read.
    """

    @F.pandas_udf("array<struct<kind string, start long, stop long>>")
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "stop": b} for k, a, b in find_spans(t)], na_action=None)

    return docs.select(F.col(id_col), search(F.col(text_col)).alias("spans"))
