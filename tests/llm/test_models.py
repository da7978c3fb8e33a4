"""Operators that learn or score, and those over pages, vectors and keys."""

import os
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfwise.llm import jobs
from shelfwise.llm.language import identify_language, learn_languages
from shelfwise.llm.licenses import find_notices, rules, scan_licenses
from shelfwise.llm.near_vectors import near_vectors
from shelfwise.llm.page_text import extract_text, main_text
from shelfwise.llm.quality import learn_quality, score_quality
from shelfwise.llm.repeated_text import cut_repeats
from shelfwise.llm.sharding import assign_shards


def test_quality_of_held_out_documents(spark, medium_dir):
    labels = {r["doc_id"]: r["quality"] for r in jobs.read(spark, medium_dir, "labels").collect()}
    rows = jobs.text_quality(spark, medium_dir).collect()
    assert len(rows) == jobs.read(spark, medium_dir, "documents").count()
    held = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([a == b for a, b in held]) >= 0.97 and len(held) > 50
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "x", None), (4, "fine words here", "c")],
                                 "doc_id BIGINT, text STRING, label STRING").selectExpr("*", "'old' AS score")
    labels = spark.createDataFrame([(4, 1), (2, 0), (9, 1), (1, None)], "doc_id BIGINT, quality INT")
    got = score_quality(docs, learn_quality(docs.drop("label", "score"), labels))
    assert got.columns == ["doc_id", "text", "label", "score"] and got.where("score BETWEEN 0 AND 1").count() == 4
    assert learn_quality(docs.drop("label", "score"), labels.limit(0)) is None
    assert score_quality(docs.limit(0), None).count() == 0


def test_language_of_held_out_documents(spark, medium_dir):
    known = {r["doc_id"]: r["lang"] for r in jobs.read(spark, medium_dir, "documents").collect()}
    rows = jobs.text_language(spark, medium_dir).collect()
    held = [known[r["doc_id"]] == r["lang_pred"] for r in rows if r["held_out"]]
    assert np.mean(held) >= 0.97 and len(rows) == len(known)


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "hello there", "en"), (2, "guten Tag", "de"), (3, None, "en"), (4, "12 ¿? !", None),
                                  (5, "", "de")], "doc_id BIGINT, text STRING, lang STRING")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_language(docs.selectExpr("*", "1 AS score"), learn_languages(docs)).collect()}
    assert {got[k] for k in (3, 4, 5)} == {("und", 0.0)} and got[1][0] == "en" and got[2][0] == "de"
    assert learn_languages(docs.limit(0)) is None and identify_language(docs.limit(0), None).count() == 0


def test_scripts_are_told_apart_by_their_first_bytes(spark):
    # Made-up words: every Greek letter has a Cyrillic one with the same second byte.
    draw = np.random.default_rng(5)
    letters = {"el": [chr(0x3B1 + i) for i in range(15)], "ru": [chr(0x431 + i) for i in range(15)]}
    assert [c.encode()[1] for c in letters["el"]] == [c.encode()[1] for c in letters["ru"]]
    rows = [(i, " ".join("".join(draw.choice(letters[lang], 5)) for _ in range(30)), lang) for i, lang in enumerate(["el", "ru"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    got = identify_language(docs.where("doc_id >= 40"), learn_languages(docs.where("doc_id < 40"))).collect()
    assert len(got) == 40 and all(r["lang_pred"] == r["lang"] for r in got)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header><a href=/>Home</a> Site name</header><nav><ul><li><a href=/a>One</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div>
<article><header><h1>Big &amp; small</h1></header><p>First
  line<br>goes&nbsp;on.<p>Second <b>bold</b><a href="x>y">link</a>.
<div class='ad'>Buy now</div><form>Name <input></form><p>Third &lt;3</p><section id="comments"><p>Nice!</p></section></article>
<aside>More stories here</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "Big & small\nFirst line goes on.\nSecond boldlink.\nThird <3"
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    assert main_text("<article><p>Kept text <b") == "Kept text"
    long = "word " * 60
    assert main_text(f"<div><a href=a>Menu</a></div><p>{long}</p><p>{long}</p>") == "\n".join([long.strip()] * 2)


@pytest.mark.parametrize("tag", [
    "<svg class='icon'/>", "<script src='x'/>", "<iframe/>", "<button-group>", "<object data=\"a>b\" />", "<button>", "<select name=a>",
    "<button>Buy</button>", "<svg><svg>a</svg>b</svg>", "<textarea><!-- </textarea>", "<button title='it's'>Buy</button>",
    "<iframe srcdoc=\"<br/>no\"></iframe>", "<script>'<svg>'</script>", "<style>p{}</style >", "<SVG>a</svg>"])
def test_the_text_after_a_tag_stays(tag):
    """The later elements of the same names must not be taken for the end of the first."""
    later = "<button>B</button><svg>c</svg><script>d</script><select><option>e</select>"
    assert main_text(f"<body>{tag}<article><p>Kept text</p>{later}<p>More</p></article>") == "Kept text\nMore"


def test_unclosed_tags_cost_time_in_proportion():
    assert main_text("<article>" + "<button>x " * 100_000).count("x") == 100_000


@pytest.mark.parametrize("sizes", [
    (8, 200, 4, 150, 3, 60), (5, 40, 12, 90, 11), (200, 2), (6, 120, 3, 5, 7, 4, 80), (30, 15, 18, 10, 25, 6),
    (4, 300, 1, 20, 2, 20, 5), (250,), (9, 60, 5, 35, 8, 45, 12), (15,), (8, 3, 100), (4, 2, 50)])
def test_main_text_without_article(sizes):
    """Headings, list items, short paragraphs and last lines of any length stay; menus and link lists go."""
    lines = [" ".join([f"w{i}"] * size) for i, size in enumerate(sizes)]
    body = "".join(f"<p>{line}</p>" for line in lines)
    menu = "".join(f"<li><a href=/{i}>Menu {i}</a></li>" for i in range(4))
    for page in (body, f"<ul>{menu}</ul><div>{body}</div>", f"<ul>{menu}</ul>{body}<ul>{menu}</ul>",
                 f"<nav>{menu}</nav>{body}<footer>About this site</footer>"):
        assert main_text(f"<html><body>{page}</body></html>").split("\n") == lines


def test_links_stay_in_an_article_and_go_elsewhere():
    long = " ".join(["word"] * 120)
    links = "".join(f"<li><a href=/{i}>One of the many other pages {i}</a></li>" for i in range(3))
    for page in (f"<p>{long}</p><ul>{links}</ul>", f"<p>{long}</p><footer>{links}</footer>",
                 f"<article><p>{long}</p></article><ul>{links}</ul>", f"<article><p>{long}</p><nav>{links}</nav></article>"):
        assert main_text(page) == long
    assert main_text(f"<article><p>{long}</p><ul>{links}</ul><p>End</p></article>").count("\n") == 4


def test_extract_text_keeps_every_page(spark, data_root):
    pages = jobs.read(spark, os.path.join(data_root, "odd"), "pages")
    rows = extract_text(pages).collect()
    assert Counter(r["page_id"] for r in rows) == Counter(r["page_id"] for r in pages.collect())
    assert all(r["n_chars"] == len(r["text"]) and "  " not in r["text"] for r in rows)


def test_license_notices(spark):
    texts = {1: "Released under the MIT License. The mit-license!", 2: "GNU General Public License, version 3.", 3: None,
             4: "Licensed under CC BY-NC 4.0.", 5: "mit", 6: "Under the Apache License, Version 2.0, or MIT\nlicense",
             7: "smit license", 8: "commit licenses"}
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id INT, text STRING")).collect()}
    assert (got[1]["name_starts"], got[1]["names"], got[1]["n_words"]) == ([3, 6], ["mit"], 8)
    assert (got[2]["name_starts"], got[2]["labels"]) == ([1], ["gpl", "gpl-3"])
    assert (got[4]["name_starts"], got[4]["labels"]) == ([], ["cc-by-nc-4.0"])
    assert (got[6]["name_starts"], got[6]["labels"]) == ([2, 8], ["apache", "apache-2.0", "mit"])
    assert all(got[k]["labels"] == [] and got[k]["score"] == 0 for k in (3, 5, 7, 8)) and got[3]["n_words"] == 0
    assert len(rules()) > 300


def spellings(pattern):
    """Texts of every way through a rule's pattern: groups with |, optional parts, [sc] and a gap."""
    pattern = re.sub(r"\(\?<?[=!](?:[^()]|\([^()]*\))*\)", "", pattern).replace(".{1,80}?", "x").replace("[sc]", "c")
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        ways = group[1].split("|") + [""] * bool(group[2])
        ways = [w for way in ways for w in spellings(way)]
        return {w for way in ways for w in spellings(pattern[:group.start()] + way + pattern[group.end():])}
    parts = re.findall(r"([^?])(\??)", pattern)
    return {"".join(way) for way in product(*((sign, "") if optional else (sign,) for sign, optional in parts))}


def test_every_license_rule_runs_on_the_texts_it_matches():
    for rule in rules():
        texts = spellings(rule.pattern.pattern.decode())
        assert texts
        for text in texts:
            assert rule.pattern.search(f" {text} ".encode()), (rule, text)
            assert rule.keyword in text.encode(), (rule, text)


@pytest.mark.parametrize("text, label", [
    (b"Creative Commons Attribution 4.0", "cc-by-4.0"), (b"Creative Commons Attribution-ShareAlike", "cc-by-sa"),
    (b"Open Software License 3.0", "osl-3.0"), (b"Expat License", "mit"), (b"CC BY 4.0", "cc-by-4.0")])
def test_license_spellings(text, label):
    assert find_notices(text).labels == [label] and find_notices(text).score == 0.8


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: MIT", "mit"), ("under GPLv2", "gpl-2"), ("released under GPLv3+", "gpl-3"), ("AGPLv3", "agpl-3"),
    ("LGPL-2.1", "lgpl-2.1"), ("MPL 2.0", "mpl-2.0"), ("GPL-2.0-or-later", "gpl-2-or-later"), ("GPL-3.0-only", "gpl-3-only"),
    ("Apache 2 helicopters", ""), ("Apache helicopters over MIT", ""), ("License: Apache-2.0", "apache-2.0"), ("MIT licensed", "mit"),
    ("# SPDX-License-Identifier: (Apache-2.0 OR MIT) AND BSD-3-Clause\nfrom mit or isc", "apache-2.0,bsd-3-clause,mit"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later OR ISC", "gpl-2-or-later,isc"),
    ("GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
     "(at your option) any later version.", "gpl,gpl-2-or-later"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\")", "apache,apache-2.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd")])
def test_licenses_as_repositories_name_them(text, labels):
    assert ",".join(find_notices(text.encode()).labels) == labels


def test_license_names_of_given_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    want = Counter()
    for r in jobs.read(spark, folder, "documents").collect():
        words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", r["text"] or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        places = {i: label for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
                  for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()}
        want[r["doc_id"], len(words), len(places), min(places, default=None), max(places, default=None),
             ",".join(sorted(set(places.values())))] += 1
    got = jobs.license_notices(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) for r in got)


def brute_groups(rows, threshold):
    """(links, group) by vector id, from every pair."""
    group, links = {r[0]: r[0] for r in rows}, Counter()
    fine = [(k, np.array(v, float), l) for k, v, l in rows
            if l is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, (a, x, own) in enumerate(fine):
        for b, y, other in fine[:i]:
            if own == other and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= threshold:
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (links[k], g) for k, g in group.items()}


@pytest.mark.parametrize("block", [2048, 40])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("shelfwise.llm.near_vectors.BLOCK", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 40] + draw.normal(size=16) * 0.25], i % 3) for i in range(300)]
    rows += [(300 + i, rows[5][1], rows[5][2]) for i in range(30)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] + [1.0] * 15, 1), (403, [], 1),
             (404, [None] + [1.0] * 15, 1), (405, [1.0, 2.0], 1), (406, [2.0, 4.0], 1), (407, rows[0][1], None)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT").repartition(4))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()} == brute_groups(rows, 0.93)


def test_vectors_of_any_length_link(spark):
    rows = [(i, [size, 2 * size], 1) for i, size in enumerate([1e-170, 1.0, 1e200, 1e-320])] + [(4, [1e200, -1e200], 1)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"))
    assert {r["vec_id"]: r["n_links"] for r in got.collect()} == {0: 3, 1: 3, 2: 3, 3: 3, 4: 0}


def test_near_vectors_of_given_embeddings(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r[c] for c in ("vec_id", "embedding", "label")) for r in jobs.read(spark, folder, "embeddings").collect()]
    got = jobs.near_vectors(spark, folder).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == brute_groups(rows, 0.93)
    assert near_vectors(jobs.read(spark, folder, "embeddings").limit(0)).count() == 0


def test_shards(spark):
    rows = [(i, None) for i in range(6000)] + [(None, "x")] * 3 + [(7, "y")] * 500
    records = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "'old' AS slot", "0 AS shard").repartition(6)
    got = assign_shards(records, [1.0, 1.0, 2.0], added_weight=1.0).collect()
    assert len(got) == len(rows)
    assert len({r["shard"] for r in got if r["doc_id"] == 7}) == 1
    sizes = Counter(r["shard"] for r in got if r["text"] is None)
    assert all(abs(sizes[i] / 6000 - share) < 0.03 for i, share in enumerate([0.25, 0.25, 0.5]))
    for shard in range(3):
        own = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert own == list(range(len(own)))
    grown = {r["doc_id"]: r["shard"] for r in assign_shards(records, [1.0, 1.0, 2.0, 1.0]).collect()}
    assert all(r["grown_shard"] in (r["shard"], 3) and r["grown_shard"] == grown[r["doc_id"]] for r in got)
    assert assign_shards(records.limit(0), [1.0]).count() == 0


@pytest.mark.parametrize("opening, closing", [
    ('<div class="content has-sidebar"><article>', "</article></div>"), ('<div id="page" class="no-sidebar">', "</div>"),
    ('<article class="post comments-open">', "</article>"), ('<article><section id="related-work">', "</section></article>"),
    ('<form id="aspnetForm"><nav>Menu</nav><article>', "</article></form>"), ('<form><main>', "</main></form>"),
    ('<div class="widget"><main><form><article>', "</article></form></main></div>")])
def test_names_around_an_article_do_not_hide_it(opening, closing):
    """Names as common page templates have them; the texts are made up."""
    paragraph = "word " * 79 + "end."
    around = '<div class="site-footer">Imprint</div><div id="sidebar-left"><p>Other stories of the day</p></div>'
    comments = '<ol class="comment-list"><li><article class="comment-body"><p>Nice, thanks a lot!</p></article></li></ol>'
    assert main_text(f"<body>{opening}<p>{paragraph}</p>{closing}{comments}{around}</body>") == paragraph


def test_many_unclosed_tags_take_little_time():
    start = time.process_time()
    main_text("<div>" * 20_000 + "<p>text</p>" + "</section>" * 40_000)
    assert time.process_time() - start < 3


def test_helper_columns_give_way_to_given_ones(spark):
    names = ["of", "starts", "ends", "part", "row", "start", "at", "place", "label", "_of"]
    docs = spark.createDataFrame([(i, "one two three four five " * 5, "en", *[f"{n}{i}" for n in names]) for i in range(4)],
                                 ["doc_id", "text", "lang", *names])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id BIGINT, quality INT")
    results = [assign_shards(docs, [1.0, 2.0]), cut_repeats(docs), score_quality(docs, learn_quality(docs, labels)),
               identify_language(docs, learn_languages(docs))]
    for result in results:
        assert all(r[n] == f"{n}{r['doc_id']}" for r in result.collect() for n in names if n in result.columns)
    assert all(set(names) <= set(result.columns) for result in results[:3])
