"""Patterns against plain regular expressions; the field on numbers and addresses no pattern finds.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from inboxlens.llm.personal_data import KINDS, find_personal_data, fit_field, luhn, pattern_spans, runs, with_added

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_patterns_match_plain_expressions():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice(["a", "é", "@", ".", "-", "+", " ", "1", "25", "4242", "0", "(", "%"]) for _ in range(rng.randint(0, 40)))
        assert pattern_spans(text) == plain_spans(text), text


def test_field_adds_other_spellings(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    phone = lambda: f"{rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(1000000, 9999999)}"
    rows = [(i, f"{word()} {word()} +{phone()} {word()} {rng.randint(1, 2100)} {word()}@{word()}.com {word()}")
            for i in range(300)]
    rows += [(1000 + i, f"{word()} 00{phone()} {word()}") for i in range(50)]
    rows += [(2000 + i, f"{word()} {rng.randint(1, 3000)} {word()}") for i in range(50)]
    rows += [(3000, None), (3001, ""), (3002, "7" * 300_000 + "a" * 300_000), (None, "me@site.org"), (3003, "1 " * 100_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    out = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(out) == len(rows)
    for i, text in rows[:400] + [(None, "me@site.org")]:
        assert [(KINDS.index(s.kind), s.start, s.end) for s in out[i].patterns] == plain_spans(text)
        assert set(out[i].patterns) <= set(out[i].spans)
    assert sum([s.kind for s in out[1000 + i].spans] == ["phone"] for i in range(50)) > 40
    assert sum(not out[2000 + i].spans for i in range(50)) > 45
    assert not out[3000].spans and not out[3001].spans
    assert find_personal_data(docs.limit(0)).count() == 0


def test_runs_of_very_many_lone_at_signs():
    tokens = [span for run in runs("word @ " * 150_000) for span in run]  # about 1 MB
    assert len(tokens) == len(set(tokens)) == 300_000


def test_field_finds_addresses_of_any_length():
    # Made-up addresses.
    field = fit_field(["write to a.b@c.org or +34 600 123 456 now"] * 5)
    text = f"mail {'x' * 90} @ host.example.org now"
    assert with_added(text, pattern_spans(text), field) == [(0, 5, text.index(" now"))]
