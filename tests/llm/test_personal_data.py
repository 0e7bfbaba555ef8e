"""Plain identifiers against the bare patterns; disguised ones by their source text.

All addresses and numbers here are made up for the test.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmend.llm.personal_data import KINDS, find_personal_data, identifiers, personal_data

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain(text):
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            odd = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            if (True, all(int(p) <= 255 for p in match[0].split(".")) if kind == 1 else 0, 12 <= len(digits) <= 19 and odd % 10 == 0, 9 <= len(digits) <= 15)[kind]:
                yield kind, *match.span()


@settings(max_examples=1500, deadline=None)
@given(st.text("0125@.+- ()a%é", max_size=60) | st.from_regex("|".join(PATTERNS)))
def test_identifiers_match_the_bare_patterns(text):
    assert sorted(identifiers(text)) == sorted(plain(text))


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane.roe (at) example [dot] org"),
        ("email", "jane at example dot org"),
        ("email", "jаne@exаmple.org"),
        ("email", "jane＠example．org"),
        ("email", "jane @ example.org"),
        ("ip", "one nine two.0.2.one zero"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("phone", "+one five five five zero one two three four five"),
        ("email", "jane at exаmple dot org"),
        ("email", "jane２ (аt) example [dot] org"),
        ("email", "jane\u200b@example.org"),
        ("ip", "one nine two dot zero dot 2 dot one"),
        ("phone", "+1 five 5 five 0 one 2 three 4"),
        ("card", "4111 1111 one111 1111"),
        ("card", "4111-1111-1111-111 one"),
        ("phone", "+1 555​ 012 3456"),
    ],
)
def test_disguised_identifiers_are_placed_in_the_source(kind, disguise):
    text = f"Éh — write to: {disguise} ; thanks"
    assert disguise in [text[s:e] for k, s, e, known in personal_data(text) if KINDS[k] == kind and not known]


def test_plain_text_has_none():
    assert personal_data("Look at the one two of us, dot your i's at noon. 3.5 (at least) – déjà vu ² @ home") == []


def test_odd_rows(documents, no_documents, odd_texts):
    assert {len(r[0]) for r in documents.select(find_personal_data()).collect()} == {0}
    assert no_documents.select(find_personal_data()).count() == 0
    long = "1" * 300_000 + "@" * 1000 + "a" * 300_000
    assert personal_data(long) == []
