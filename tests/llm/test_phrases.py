"""Phrases against counts in plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import jobs
from shelfwise.llm.phrases import collocations

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(docs):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= 10}
        gone = {part for p, c in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * c >= 50 * f[part]}
        found = []
        for p, a in frequent.items():
            if p not in gone:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows |= {(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:2000], 1)}
    return rows


@pytest.mark.parametrize("container, parts", [(1_000_000, 3), (500, 8)])
def test_collocations_of_odd_texts(spark, container, parts, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.phrases.CONTAINER", container)
    draw = random.Random(9)
    vocabulary = ["the", "The", "of", "é", "É", "new", "york", "state", "x-y", "\x00", "a b"] + [f"w{i}" for i in range(60)]
    docs = []
    for _ in range(600):
        words = draw.choices(vocabulary, weights=[30 // (i + 1) + 1 for i in range(len(vocabulary))], k=draw.randint(0, 40))
        words = [w if w != "new" else "New York State" for w in words]
        docs.append(("".join(w + draw.choice([" "] * 12 + ["\t", ". ", ",", "\n", "  "]) for w in words), draw.choice(["en", "en", "de", None])))
    docs += [(None, "en"), ("", None), ("same " * 30_000, "fr"), ("one two", "es"), ("...", "it")] + [("of the", "und")] * 12
    frame = spark.createDataFrame([(t, l, 0) for t, l in docs], "text STRING, lang STRING, n INT").repartition(parts)
    got = collocations(frame).collect()
    assert {tuple(r) for r in got} == plain_collocations(docs) and len(got) == len(plain_collocations(docs)) > 100
    assert collocations(frame.limit(0)).count() == 0


def test_collocations_of_given_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = [(r["text"], r["lang"]) for r in jobs.read(spark, folder, "documents").collect()]
    assert {tuple(r) for r in jobs.document_phrases(spark, folder).collect()} == plain_collocations(docs)
