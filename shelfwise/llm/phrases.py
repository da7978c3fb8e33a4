"""Find phrases whose words stand together far more often than each of them would suggest.

Phrases are counted in a trie over word ids.  A task enters a slice of texts and spills
the trie in sorted order, one run for each container of subtrees: a node is one word id,
however many phrases lead through it.  The runs of a container come together in one task,
which merges them and keeps what is frequent.

A container holds the subtrees of first words with one code, as many as fit a task's
memory.  Where the phrases after one code are too many, the container bursts: they are
dealt to several by all their words, and the counts of their shorter phrases are added up
afterwards.  So no container grows with a very common word.

The id of a word is a 64-bit fingerprint of its language and letters.  Among a billion
different words, two share one with a probability of 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import stage
from .repeated_text import pack_ints, unpack_ints
from .words import Texts, Words, mix, slices, sums, word_bytes

CONTAINER = 500_000   # phrases, about 100 bytes of memory each
CODES = 1 << 18
SLICE = 2 << 20
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"  # no phrase reaches across these
IN_WORD = word_bytes(BREAKS + b"\x20\x09")
BREAK = ~word_bytes(BREAKS)

WORDS = "lang STRING, word STRING, id BIGINT, n BIGINT"
RUNS = "part BIGINT, nodes BINARY, firsts BINARY, seconds BINARY, thirds BINARY, n BINARY"
PHRASES = "first BIGINT, second BIGINT, third BIGINT, n BIGINT"


def word_ids(texts: Texts, langs: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of some texts and their ids; ``langs`` has a number for each text's language."""
    words = texts.find_words(IN_WORD)
    owners = np.repeat(langs, np.diff(words.offsets))
    return words, mix(words.fingerprints(True) + owners) | np.uint64(1)  # 0 stands for no word


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("code").to_numpy().view(np.uint64)
        for texts in slices(batch.column("text"), SLICE):
            words, ids = word_ids(texts, langs[texts.first:texts.first + len(texts)])
            ids, first, n = np.unique(ids, return_index=True, return_counts=True)
            raw = texts.data.tobytes().lower()
            found = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            row = np.searchsorted(words.offsets, first, side="right") - 1 + texts.first
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(row)), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array(ids.view(np.int64)), pa.array(n)], names=["lang", "word", "id", "n"])


def merged(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray | None = None) -> tuple:
    """Equal phrases once, in order of their ids, with their number."""
    order = np.lexsort((third, second, first))
    first, second, third = first[order], second[order], third[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])
    cuts = np.append(np.flatnonzero(new), len(order))
    n = np.diff(cuts) if n is None else sums(n[order], cuts)
    return first[new], second[new], third[new], n


class Containers:
    """Which container a phrase belongs to, from how many words have its first word's code."""

    def __init__(self, counts: np.ndarray):
        self.ways = np.maximum(1, -(-counts // CONTAINER))
        burst = self.ways > 1
        filled = np.cumsum(np.where(burst, 0, counts)) // CONTAINER
        self.whole = int(filled[-1]) + 1  # those below this number never burst
        self.base = np.where(burst, self.whole + np.cumsum(np.where(burst, self.ways, 0)) - self.ways, filled)

    def of(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        code = (first % np.uint64(len(self.base))).astype(np.int64)
        return self.base[code] + (mix(first + mix(second + mix(third))) % self.ways[code].astype(np.uint64)).astype(np.int64)


def spill(part: int, first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray) -> tuple:
    """A container's subtrees level by level: the ids of the nodes, and how many leaves lie under each."""
    top = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    middle = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
    leaves = np.concatenate([[len(top)], np.diff(top, append=len(n)), np.diff(middle, append=len(n))])
    return part, pack_ints(leaves), first[top].tobytes(), second[middle].tobytes(), third.tobytes(), pack_ints(n)


def load(run: dict) -> tuple:
    leaves, third = unpack_ints(run["nodes"]), np.frombuffer(run["thirds"], np.uint64)
    top, middle = np.split(leaves[1:], [leaves[0]])
    return (np.repeat(np.frombuffer(run["firsts"], np.uint64), top), np.repeat(np.frombuffer(run["seconds"], np.uint64), middle),
            third, unpack_ints(run["n"]))


def count_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(first, second, third, n): phrases of two and three words that occur ``least`` times; third is 0 for two."""
    counts = np.zeros(CODES, dtype=np.int64)
    code = F.expr("CAST(id AS DECIMAL(20, 0)) + IF(id < 0, 18446744073709551616BD, 0BD)") % CODES
    for row in words.groupBy(code.cast("int").alias("code")).agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["code"]] = row["n"]
    containers = docs.sparkSession.sparkContext.broadcast(Containers(counts))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("code").to_numpy().view(np.uint64)
            for texts in slices(batch.column("text"), SLICE):
                words, ids = word_ids(texts, langs[texts.first:texts.first + len(texts)])
                if len(ids) < 2:
                    continue
                breaks = np.concatenate([[0], np.cumsum(BREAK[texts.data], dtype=np.int32)])
                joined = np.append(breaks[words.starts[1:]] == breaks[words.ends[:-1]], False)
                inner = words.offsets[(words.offsets > 0) & (words.offsets < len(ids))]
                joined[inner - 1] = False
                at = np.flatnonzero(joined)
                third = np.where(joined[at + 1], ids[np.minimum(at + 2, len(ids) - 1)], np.uint64(0))
                phrases = merged(ids[at], ids[at + 1], third)
                part = containers.value.of(*phrases[:3])
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1)).tolist() + [len(order)]
                runs = [spill(int(part[order[a]]), *(column[order[a:b]] for column in phrases)) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pylist([dict(zip(("part", "nodes", "firsts", "seconds", "thirds", "n"), run)) for run in runs],
                                                 schema=schema)

    schema = pa.schema([("part", pa.int64())] + [(name, pa.binary()) for name in ("nodes", "firsts", "seconds", "thirds", "n")])

    def merge(table: pa.Table) -> pa.Table:
        first, second, third, n = merged(*(np.concatenate(level) for level in zip(*map(load, table.to_pylist()))))
        pairs = np.append(np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])), len(n))
        of_pairs = sums(n, pairs)
        burst = table["part"][0].as_py() >= containers.value.whole
        pairs, of_pairs = pairs[:-1][burst | (of_pairs >= least)], of_pairs[burst | (of_pairs >= least)]
        threes = np.flatnonzero((third > 0) & (n >= least))
        rows = np.concatenate([pairs, threes])
        return pa.table({"first": first[rows].view(np.int64), "second": second[rows].view(np.int64),
                         "third": np.concatenate([np.zeros(len(pairs), np.int64), third[threes].view(np.int64)]),
                         "n": np.concatenate([of_pairs, n[threes]])})

    return (docs.mapInArrow(enter, RUNS).groupBy("part").applyInArrow(merge, PHRASES)
                .groupBy("first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words in each language by how firmly they hang together.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (all
    words of the language) and score, a million times ``a * a / (l * r)`` rounded down.  A phrase
    is cut where that is lowest.  It must occur ``least`` times, and not have ``covered`` percent
    of its occurrences within one longer phrase that does.  Ties go to the more frequent phrase,
    then by its bytes.

    Words are what white space and the signs in ``BREAKS`` leave, with A-Z in lower case.  Null
    texts are empty and a null language is ``und``.  Repeated rows count each, other columns are
    ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    docs = docs.select("*", F.xxhash64("lang").alias("code"))
    words = stage(docs.mapInArrow(count_words, WORDS).groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
    phrases = stage(count_phrases(docs, words, least), "phrases")
    frequent = words.where(F.col("n") >= least)

    def word(place: str) -> DataFrame:
        return frequent.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"), "lang")

    pairs = stage(phrases.where("third = 0").drop("third").join(word("first"), "first").join(word("second").drop("lang"), "second"), "pairs")
    threes = (phrases.where("third <> 0")
                     .join(pairs.select("lang", "first", "second", "first_word", "first_n", F.col("n").alias("start_n")), ["first", "second"])
                     .join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("first_word").alias("second_word"),
                                        F.col("second_word").alias("third_word"), F.col("second_n").alias("third_n"), F.col("n").alias("end_n")),
                           ["second", "third"]))
    longest = (phrases.where("third <> 0").select(F.expr("stack(2, first, second, n, second, third, n) AS (first, second, longer)"))
                      .groupBy("first", "second").agg(F.max("longer").alias("longer")))

    def score(left: str, right: str) -> str:
        l, r, a = (f"CAST({name} AS DECIMAL(14, 0))" for name in (left, right, "n"))
        return f"({a} * {a} * 1000000) DIV ({l} * {r})"

    kept_pairs = (pairs.join(longest, ["first", "second"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * n")
                       .selectExpr("lang", "first_word || ' ' || second_word AS phrase", "n AS a", "first_n AS l", "second_n AS r",
                                   f"{score('first_n', 'second_n')} AS score"))
    kept_threes = (threes.selectExpr("*", f"{score('first_n', 'end_n')} AS early", f"{score('start_n', 'third_n')} AS late")
                         .selectExpr("lang", "concat_ws(' ', first_word, second_word, third_word) AS phrase", "n AS a",
                                     "IF(late < early, start_n, first_n) AS l", "IF(late < early, third_n, end_n) AS r", "least(early, late) AS score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept_pairs.union(kept_threes).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                      .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
                      .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
