"""Finding e-mail addresses, IP addresses, card and phone numbers, also disguised ones.

Each text is searched as it stands, and again after each step of normalising it:
look-alike characters become ASCII, then spelled digits become digits, then "at"
and "dot" become signs where they stand for them. Every character keeps the part of
the source it came from, so that what is found is reported by its place in the
original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

#: Letters of other alphabets and signs that look like ASCII ones.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "һ": "h", "ԁ": "d",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "Ѕ": "S", "І": "I",
    "α": "a", "ν": "v", "ο": "o", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O",
    "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "ı": "i", "ɡ": "g", "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-", "。": ".",
}

DIGIT_WORDS = {word: str(digit) for digit, word in enumerate("zero one two three four five six seven eight nine".split())}

#: Characters that are not seen, which split an identifier.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"


def _single_characters() -> dict[str, str]:
    """Every character that stands for one ASCII character: compatibility forms, digits of any script and look-alikes."""
    found = {}
    for code in range(0x80, 0x20000):
        plain = unicodedata.normalize("NFKC", chr(code))
        digit = unicodedata.decimal(chr(code), None)
        if digit is not None:
            found[chr(code)] = str(digit)
        elif len(plain) == 1 and plain.isascii():
            found[chr(code)] = plain
    return found | LOOKALIKES | dict.fromkeys(INVISIBLE, "")


SINGLE = _single_characters()
_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
_DOT = r"\s?[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s?"

#: A digit word on its own or a number, and runs of them with what may stand between them in an identifier.
DIGIT_ITEM = re.compile(rf"[0-9]++|(?<![^\W\d_]){_WORD}(?![^\W\d_])")
DIGIT_RUN = re.compile(rf"(?:{DIGIT_ITEM.pattern})(?:(?:{_DOT}| dot |[ ().-]{{0,3}})(?:{DIGIT_ITEM.pattern}))*+")

#: What to look for in lower-case text, each with strings of which one must be there.
SIGNS = (
    ("@", re.compile(r"\s?[(\[{<]\s?(?:at|@)\s?[)\]}>]\s?"), ("at)", "at]", "at}", "at>", "at )", "at ]", "at }", "at >", "@)", "@]", "@}", "@>", "@ ")),
    ("@", re.compile(rf"(?<=[a-z0-9]) at (?=[a-z0-9-]+(?: dot |{_DOT}))"), ("dot", ".)", ".]", ".}", ".>", ". )", ". ]", ". }", ". >")),
    ("@", re.compile(r"(?<=[a-z0-9]) @ (?=[a-z0-9])"), (" @ ",)),
    (".", re.compile(_DOT), ("dot", "(.", "[.", "{.", "<.", "( .", "[ .", "{ .", "< .")),
    (".", re.compile("(?<=[a-z0-9]) dot (?=[a-z0-9])"), (" dot ",)),
)
ASCII_LOWER = {code: code + 32 for code in range(65, 91)}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def identifiers(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind number, start and end of each undisguised identifier; those of one kind do not overlap."""
    done = 0
    for host in HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < host.start():
            done = host.end()
            yield 0, start, done
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            yield 1, *match.span()
    for match in CARD.finditer(text):
        if len(match[0]) >= 12 and 12 <= len(digits := NOT_DIGITS.sub("", match[0])) <= 19 and _luhn(digits):
            yield 2, *match.span()
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            yield 3, *match.span()


def odd_characters(text: str) -> list[tuple[int, int, str]]:
    """Start, end and replacement of each character that stands for an ASCII one or is not seen."""
    odd = "" if text.isascii() else "".join(set(text) & SINGLE.keys())
    return [(m.start(), m.end(), SINGLE[m[0]]) for m in re.finditer(f"[{re.escape(odd)}]", text)] if odd else []


def _lower(text: str) -> str:
    lower = text.lower()
    return lower if len(lower) == len(text) else text.translate(ASCII_LOWER)


def spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """The same for digit words next to digits or each other, and for the space or hyphen that parts them."""
    lower, found = _lower(text), []
    if not any(word in lower for word in DIGIT_WORDS):
        return found
    for run in DIGIT_RUN.finditer(lower):
        items = list(DIGIT_ITEM.finditer(lower, *run.span()))
        for before, item in zip([None, *items], items if len(items) > 1 else ()):
            if before and item.start() - before.end() == 1 and lower[before.end()] in " -" and (before[0] in DIGIT_WORDS or item[0] in DIGIT_WORDS):
                found.append((before.end(), item.start(), ""))
            if item[0] in DIGIT_WORDS:
                found.append((*item.span(), DIGIT_WORDS[item[0]]))
    return found


def spelled_signs(text: str) -> list[tuple[int, int, str]]:
    """The same for "at" and "dot" where they stand for signs, without overlaps."""
    lower, found = _lower(text), []
    for sign, pattern, cues in SIGNS:
        if any(cue in lower for cue in cues):
            found += [(*match.span(), sign) for match in pattern.finditer(lower)]
    done, kept = 0, []
    for start, end, piece in sorted(found):
        if start >= done:
            kept.append((start, end, piece))
            done = end
    return kept


def disguised(text: str) -> Iterator[tuple[int, int, int]]:
    """Identifiers that only a normalised text shows, by their place in the source.

    Each normaliser reads what the one before it wrote, so disguises may be
    combined; identifiers are looked for after each.
    """
    plain, starts, ends = text, None, None
    for normaliser in (odd_characters, spelled_digits, spelled_signs):
        changes = normaliser(plain)
        if not changes:
            continue
        if starts is None:
            starts = np.arange(len(text))
            ends = starts + 1
        kept, out, done = np.ones(len(plain), bool), [], 0
        for start, end, piece in changes:
            out += [plain[done:start], piece]
            kept[start + len(piece) : end] = False
            ends[start] = ends[end - 1]
            done = end
        plain, starts, ends = "".join([*out, plain[done:]]), starts[kept], ends[kept]
        for kind, start, end in identifiers(plain):
            begins, stops = int(starts[start]), int(ends[end - 1])
            if text[begins:stops] != plain[start:end]:
                yield kind, begins, stops


def personal_data(text: str) -> list[tuple[int, int, int, bool]]:
    """All spans in text order, the undisguised ones marked; a disguised one inside another of its kind is left out."""
    spans = [(kind, start, -end, False) for kind, start, end in identifiers(text)]
    spans += {(kind, start, -end, True) for kind, start, end in disguised(text)}
    found, reached = [], dict.fromkeys(range(len(KINDS)), 0)
    for kind, start, end, hidden in sorted(spans):
        if not hidden or -end > reached[kind]:
            found.append((start, kind, -end, not hidden))
        reached[kind] = max(reached[kind], -end)
    return [(kind, start, end, known) for start, kind, end, known in sorted(found)]


def find_personal_data(text: str = "text") -> Column:
    """Spans (kind, start, end, plain) of each whole text, counted in characters, the end excluded.

    They are ordered by start, then by kind as in ``KINDS``. ``plain`` is false for
    identifiers that were disguised. Null and empty texts have none.
    """
    kind_of = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = [[{"kind": KINDS[k], "start": s, "end": e, "plain": p} for k, s, e, p in personal_data(t or "")] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(kind_of))

    return spans.asNondeterministic()(F.col(text))
