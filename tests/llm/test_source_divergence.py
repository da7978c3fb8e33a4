"""Divergence of sources against sums over all terms in plain Python."""

import os
import re
from collections import Counter, defaultdict

import numpy as np

from shelfwise.llm import jobs
from shelfwise.llm.source_divergence import share, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_divergence(docs):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall((text or "").translate(ASCII_LOWER))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    rows = set()
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= 3]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        whole, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, p in own.items():
            pairs = {s: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for s, q in own.items() if s != source}
            terms = {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if groups[source][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, 200)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                rows |= {(lang, source, part, item, values[item], i) for i, item in enumerate(order, 1)}
    return rows


def test_divergence_of_odd_texts(spark):
    copied = [("Same old words, SAME", "en", "b")] * 40 + [("Same old words, SAME", "en", "a")] * 9 + [("Same old words, SAME", "de", "a")] * 3
    docs = [("a b c d é É", "en", "a"), ("a b c", "en", "b"), ("A x y z", "en", "c"), (None, "en", "silent"), ("", None, "a"),
            ("...", "zz", None), ("one", "zz", "q"), ("a-b c\x00a", "en", None), ("long " * 50_000, "fr", "a"), ("long", "fr", "b"),
            ("long way", "fr", "a")] + copied
    frame = spark.createDataFrame([(t, l, s, 1) for t, l, s in docs], "text STRING, lang STRING, source STRING, n INT")
    for parts in (1, 7):
        got = source_divergence(frame.repartition(parts)).collect()
        assert {tuple(r) for r in got} == plain_divergence(docs) and len(got) == len(plain_divergence(docs))
    assert source_divergence(frame.limit(0)).count() == 0


def test_divergence_of_given_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = [(r["text"], r["lang"], r["source"]) for r in jobs.read(spark, folder, "documents").collect()]
    assert {tuple(r) for r in jobs.source_vocabularies(spark, folder).collect()} == plain_divergence(docs)


def test_shares_of_large_counts_are_exact():
    for n, total in [(3 * 10 ** 12, 4 * 10 ** 12 + 7), (0, 10 ** 13), (5, 6), (0, 1)]:
        assert share(np.array([n]), np.array([total]))[0] == 1 + 10 ** 9 * (n + 1) // total
