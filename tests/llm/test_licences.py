"""Licence notices against comparing every passage with every wording."""

import random
import re

from tarmac.llm.licences import find_licences, known_wordings


WORD = r"[0-9A-Za-z\x80-\U0010ffff]+"


def pairs(text):
    own = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return set(zip(own, own[1:], strict=False))


def passages(text):
    """Lines, paragraphs and the whole text."""
    spans = {(m.start(), m.end()) for m in re.finditer(r"[^\n]*\n|[^\n]+$", text)} | {(0, len(text))}
    edges = sorted({0, len(text)} | {m.start() for m in re.finditer(r"(?m)^\n", text)})
    return spans | set(zip(edges, edges[1:], strict=False))


def expected(docs, wordings, likeness):
    """Every passage, and every stretch of a wording's length, with every wording; the best of those that overlap."""
    out = set()
    for doc, text in docs:
        text = text or ""
        words = [m.span() for m in re.finditer(WORD, text)]
        found = []
        for name, body in wordings:
            other, width = pairs(body), len(re.findall(WORD, body))
            stretches = {(words[i][0], words[i + width - 1][1]) for i in range(len(words) - width + 1)}
            for begin, end in passages(text) | stretches:
                own = pairs(text[begin:end])
                common = len(own & other)
                if own and 2 * common >= likeness * (len(own) + len(other)):
                    found.append((len(own) + len(other) - 3 * common, begin - end, begin, name))
        kept = []
        for _, length, begin, name in sorted(found):
            if all(begin - length <= b or begin >= e for b, e in kept):
                kept.append((begin, begin - length))
                out.add((doc, name, begin, -length))
    return out


def test_equals_comparison_with_every_wording(spark):
    rng = random.Random(2)
    wordings = [w for w in known_wordings() if len(w[1]) < 700]
    docs = [(0, None), (1, ""), (2, "\n\n"), (3, "the")]
    for n in range(60):
        lines = []
        for _ in range(rng.randint(1, 5)):
            words = rng.choice(wordings)[1].split(" ") if rng.random() < 0.6 else "é word of made up prose".split(" ")
            words = [w.upper() if rng.random() < 0.2 else w for w in words if rng.random() > 0.05]
            lines.append(" ".join(words) + rng.choice(["\n", "\n\n", ""]))
        docs.append((n + 4, rng.choice(["\n", "\nÉ\n"]).join(lines)))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, licence string").repartition(3)
    found = find_licences(frame, wordings).collect()
    assert {(r["doc_id"], r["licence"], r["start"], r["length"]) for r in found} == expected(docs, wordings, 0.8)
    assert find_licences(frame, []).count() == find_licences(frame.limit(0), wordings).count() == 0


def test_licences_and_versions_are_told_apart(spark):
    wordings = known_wordings()
    whole = {name: body for name, body in wordings if len(body) > 700}
    apache = next(body for name, body in wordings if name == "Apache-2.0" and "\n\n" in body)
    prose = "some words of made up prose that stand around a notice " * 5
    cases = [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("Licensed under the Mozilla Public License, Version 2.0.", "MPL-2.0"),
        (f"{prose}Licensed under the Apache License, Version 2.0. {prose}", "Apache-2.0"),
        (f"{prose}\n\n{apache}\n\n{prose}", "Apache-2.0"),
        *((f"{prose}\n{body}\n{prose}", name) for name, body in whole.items()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["licence"]) for r in find_licences(docs, wordings).collect())
    assert found == [(i, name) for i, (_, name) in enumerate(cases)]
