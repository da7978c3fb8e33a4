"""Text operators against plain-Python versions of what they promise."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs
from shelfwise.llm.benchmark_overlap import contained_items
from shelfwise.llm.near_text import canopy_links, near_duplicates
from shelfwise.llm.packing import pack
from shelfwise.llm.repeated_text import cut_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def made_up_texts(n=400, seed=5):
    """Random texts with copies, near copies, shared passages and odd ones; made up for the test."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    fresh = lambda size: [draw.choice(vocabulary) for _ in range(size)]
    passage, texts = fresh(30), []
    for i in range(n):
        kind = i % 8
        if kind < 3 or not texts:
            words = fresh(draw.randint(1, 120))
        elif kind == 3:
            words = list(draw.choice(texts))
        elif kind in (4, 5):
            words = list(draw.choice(texts))
            for _ in range(draw.randint(1, 3)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        elif kind == 6:
            words = fresh(10) + passage[draw.randint(0, 10):] + fresh(10)
        else:
            words = ["same"] * draw.randint(1, 40)
        texts.append(words)
    out = [draw.choice([" ", "\n", "  ", "\t"]).join(words) for words in texts]
    return out + ["", None, " \n ", "One", "one", "a b c d", "A b C d", "x y z w v", "the end. Next " * 20]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in texts.items()],
                                 "doc_id BIGINT, text STRING, n_shingles STRING").repartition(5)


def shingle_set(text, width=5):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def groups_of(texts, percent):
    sets = {k: shingle_set(t) for k, t in texts.items()}
    group = {k: k for k in texts}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    holders = defaultdict(list)
    for k, s in sets.items():
        for shingle in s:
            holders[shingle].append(k)
    for a, b in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {k: (len(sets[k]), root(k)) for k in texts}


@pytest.mark.parametrize("percent, block", [(80, 256), (85, 256), (85, 3)])
def test_near_duplicates_equal_brute_force(spark, texts, percent, block, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.near_text.BLOCK", block)
    got = near_duplicates(frame(spark, texts), percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups_of(texts, percent)
    assert len(got) == len(texts) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_given_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = {r["doc_id"]: r["text"] for r in jobs.read(spark, folder, "documents").collect()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jobs.near_texts(spark, folder).collect()}
    assert got == groups_of(texts, 85)


def test_near_duplicates_of_one_large_group(spark):
    """Each text differs from the next by a little, so the first and last have nothing in common."""
    words = [f"w{i}" for i in range(1000)]
    texts = {i: " ".join(words[i:i + 100]) for i in range(0, 900, 3)}
    got = near_duplicates(frame(spark, texts), 85).collect()
    assert {r["component_id"] for r in got} == {0}


def test_large_group_of_near_copies_costs_work_for_its_members_alone(spark, monkeypatch):
    """Copies with one word changed all reach the text they come from, so no two blocks meet."""
    monkeypatch.setattr("shelfwise.llm.near_text.BLOCK", 10)
    words = [f"w{i}" for i in range(100)]
    texts = {i: " ".join(words[:i] + ["new"] + words[i + 1:]) for i in range(100)} | {100: " ".join(words)}
    docs = frame(spark, texts).drop("n_shingles")
    members = spark.createDataFrame([(100, i) for i in texts], "canopy BIGINT, node BIGINT")
    links = canopy_links(members, docs, 85).collect()
    assert {(r["a"], r["b"]) for r in links} == {(i, 100) for i in range(100)}
    assert {r["component_id"] for r in near_duplicates(docs, 85).collect()} == {0}


def without_repeats(texts, width=13):
    first = {}
    words = {k: WORD.findall(texts[k] or "") for k in texts}
    for k in sorted(texts):
        for i in range(len(words[k]) - width + 1):
            first.setdefault(tuple(words[k][i:i + width]), k)
    out = {}
    for k, own in words.items():
        gone = {j for i in range(len(own) - width + 1) if first[tuple(own[i:i + width])] < k
                for j in range(i, i + width)}
        out[k] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def test_cut_repeats_equals_brute_force(spark, texts, monkeypatch):
    want = without_repeats(texts)
    for _ in range(2):
        got = {r["doc_id"]: (r["n_words"], r["n_removed"], " ".join(WORD.findall(r["text"] or "")))
               for r in cut_repeats(frame(spark, texts)).collect()}
        assert got == want
        # Once more with groups so small that common prefixes are split by their whole window.
        monkeypatch.setattr("shelfwise.llm.repeated_text.GROUP_SIZE", 300)


def test_false_matches_of_hashes_cut_nothing(spark, texts, monkeypatch):
    """As if the hash of every word run stood in several documents: only equal words count."""
    monkeypatch.setattr("shelfwise.llm.repeated_text.shared_anchors", lambda docs, groups: docs.select(
        "doc_id", F.array(F.lit(0).cast("long")).alias("starts"), F.array(F.lit(1 << 40)).alias("ends")).distinct())
    got = {r["doc_id"]: r["n_removed"] for r in cut_repeats(frame(spark, texts)).collect()}
    assert got == {k: gone for k, (_, gone, _) in without_repeats(texts).items()}


def test_cut_repeats_keeps_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(13))
    rows = [(text, "a", 5, 1), (f"new {text}", "b", 6, 2), (None, None, None, 3)]
    got = cut_repeats(spark.createDataFrame(rows, "text STRING, lang STRING, n_words INT, doc_id INT"))
    assert got.columns == ["text", "lang", "doc_id", "n_words", "n_removed"]
    assert {tuple(r) for r in got.collect()} == {(text, "a", 1, 13, 0), ("new", "b", 2, 14, 13), (None, None, 3, 0, 0)}


def test_cut_repeats_of_given_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = {r["doc_id"]: r["text"] for r in jobs.read(spark, folder, "documents").collect()}
    got = {tuple(r) for r in jobs.repeats_removed(spark, folder).collect()}
    assert got == {(k, n, gone, hashlib.sha256(kept.encode()).hexdigest())
                   for k, (n, gone, kept) in without_repeats(texts).items()}


def test_contained_items_equal_brute_force(spark, texts):
    def runs(text, width):
        words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWER))
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}, len(words)

    texts = texts | {1000: "He said: to be, or not to be there", 1001: "to be", 1002: "To be or not"}
    items = {k: " ".join((t or "").split()[:15]) for k, t in texts.items() if k % 9 == 0 and k < 1000}
    items |= {900: None, 901: "", 902: "...", 903: "to be or not", 904: "be there", 905: "Same"}
    got = contained_items(frame(spark, texts), spark.createDataFrame(list(items.items()), "item_id BIGINT, text STRING"))
    want = set()
    for i, item in items.items():
        width = min(5, runs(item, 5)[1])
        for k, text in texts.items() if width else ():
            wanted = runs(item, width)[0]
            shared = len(wanted & runs(text, width)[0])
            if 100 * shared >= 80 * len(wanted):
                want.add((k, i, shared))
    assert {(r["doc_id"], r["item_id"], r["shared"]) for r in got.collect()} == want and len(want) > 40
    assert {(1000, 903, 1), (1002, 903, 1), (1000, 904, 1)} <= want


def test_packing_loses_nothing(spark, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(frame(spark, texts), jobs.token_ranks(), length=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert pieces.keys() == texts.keys()
    for k, own in pieces.items():
        ids = model.encode(texts[k] or "", add_special_tokens=False).ids + [0]
        at = 0
        for r in sorted(own, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids"]) == (at, len(ids), ids[at:at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    padding = total = 0
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at and r["length"] > 0
            at += r["length"]
        assert at <= 256
        total += at
        padding += 0 if at & (at - 1) == 0 else 256 - at
    assert padding < 0.05 * total


def test_added_tokens_are_packed_as_such(spark):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    # Made up for the test; the third and fourth text hold the string only when joined.
    texts = [f"One.{end}Two", f"a  {end}  b {end}{end}\n\n{end}'s", "x <|endo", "ftext|> y", end, f"{end} é", f"é\n{end}\nb "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").coalesce(1)
    got = defaultdict(list)
    for r in pack(docs, jobs.token_ranks()).orderBy("doc_id", "start").collect():
        got[r["doc_id"]] += r["ids"]
    assert got == {k: model.encode(t, add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}


def test_digests_of_packed_documents(spark, small_dir):
    pieces = pack(jobs.read(spark, small_dir, "documents"), jobs.token_ranks()).collect()
    want = sorted((r["doc_id"], r["start"], r["length"], zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"])))
                  for r in pieces)
    got = jobs.packed_sequences(spark, small_dir).select("doc_id", "start", "length", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("run", [near_duplicates, cut_repeats, lambda d: pack(d, jobs.token_ranks()),
                                 lambda d: contained_items(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0


@pytest.mark.parametrize("run", [near_duplicates, cut_repeats, lambda d: pack(d, jobs.token_ranks()).where("start = 0")])
def test_null_keys_and_repeated_rows(spark, run):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, None), (3, text), (3, text), (7, text)]
    got = run(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["3", "3", "7", "None", "None"]
