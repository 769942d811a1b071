import re

import pytest

from opslake.llm.personal import KINDS, as_text, find_personal_data

#: All names, addresses and numbers in this file are made up for the tests.
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_rules(text):
    found = [(kind, m.start(), m.end()) for kind in KINDS for m in re.finditer(RULES[kind], text or "") if valid(kind, m.group())]
    return ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in found)


def found_in(documents, rows):
    found = find_personal_data(documents(rows))
    return [tuple(r) for r in found.select("doc_id", as_text(found.ruled), as_text(found.found)).collect()]


TEXTS = [
    None,
    "",
    "no data here",
    "a.b@c.de",
    "ä😀 é a@b.cd%x@e.fg a@b a@@b.c ...@-.-.- q@r.s.t.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.0001 9.9.9.99999999999999999999",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 12 5500005555555559",
    "+1 (555) 010-0199 4111111111111111 and +44 20 7946 0958. +1-2",
    "a@b.c" + ".d" * 5000 + " " + "x" * 50000 + " 10.0.0.1",
    " ".join(f"10.0.{i // 250}.{i % 250}" for i in range(3000)),
]


def test_rules_equal_brute_force(documents):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, TEXTS[3])]
    found = found_in(documents, rows)
    assert sorted((r[:2] for r in found), key=str) == sorted(((i, by_rules(text)) for i, text in rows), key=str)


def test_patterns_find_what_rules_miss(documents):
    rows = [(i, f"item {i} phone number +1 (555) 010-{1000 + i} thanks") for i in range(20)]
    crowded = "see +1 (555) 010-2000 4111111111111111 there"
    unseen = "my phone number 0555 0102 001 thanks"
    clean = "order number 0555 0102 001 shipped, room 12, 4111111111111112"
    found = {r[0]: r[1:] for r in found_in(documents, rows + [(100, crowded), (101, unseen), (102, clean), (103, crowded)])}
    phone, other = crowded.index("+"), unseen.index("0555")
    assert found[100] == found[103] == ("", f"phone:{phone}:{phone + 17}")
    assert found[101] == ("", f"phone:{other}:{other + 13}")
    assert found[102] == ("", "")
    assert all(found[i][0] == found[i][1] != "" for i in range(20))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_find(documents, rows):
    assert found_in(documents, rows) == [(i, "", "") for i, _ in rows]
