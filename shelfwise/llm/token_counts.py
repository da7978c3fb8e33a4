"""Count the tokens of every text by looking words up instead of tokenizing them again.

The tokenizer must drop white space, so the tokens of a text are those of its words.
Their counts come from two tables.  The first goes to every task: words that the
vocabulary holds whole, which are the most frequent ones of the text it was learned from.
The second belongs to each worker process and takes in the words the first one lacks, so a
process tokenizes a word once in a while at most and no word travels between machines.

Words are found by 64-bit fingerprints.  Two different words share one with probability
near 2**-64, so a wrong count is not to be expected in any corpus.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACES, Texts, Words, slices, sums, word_bytes

FREQUENT_SLOTS = 1 << 19  # 12 bytes each
CACHE_SLOTS = 1 << 21
AT_ONCE = 4096            # words tokenized in one call

_LETTER = word_bytes(bytes(c for c in range(256) if not chr(c).isalpha() or c > 127))
_DIGIT = word_bytes(bytes(c for c in range(256) if not 48 <= c < 58))
_ASCII = word_bytes(bytes(range(128, 256)))
_SPACE = ~word_bytes(SPACES)

# Every kind of edge between words: contractions, numbers, signs, accents, two scripts and odd spaces.
PROBE = "It's 'tis  the U.S.'s 3rd-best, 1,024 étés '́a!' x y\tZürich中文 'D'LL?'re 5'm … a\x1fb\n"


def cut_words(texts: Texts) -> Words:
    """Cut texts at white space and wherever tokens never reach across.

    An apostrophe stays with the letters after it, as in ``'ll``, and characters outside
    ASCII stay with their neighbours, as they may combine.
    """
    data = texts.data
    inside = ~_SPACE[data]
    opens = inside.copy()
    before, after = data[:-1], data[1:]
    plain = _ASCII[before] & _ASCII[after]
    edge = _DIGIT[after] | _DIGIT[before] | (_LETTER[before] & ~_LETTER[after]) \
        | (~_LETTER[before] & (before != ord("'")) & _LETTER[after])
    opens[1:] &= _SPACE[before] | (plain & edge)
    firsts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    opens[firsts] = inside[firsts]
    starts = np.flatnonzero(opens)
    # A word ends before the next one or the white space in between.
    stops = ~inside
    stops[starts] = True
    stops = np.append(np.flatnonzero(stops), len(data))
    return Words(texts, starts, stops[np.searchsorted(stops, starts, side="right")],
                 np.searchsorted(starts, texts.offsets))


class Lengths:
    """Hash table from a word's fingerprint to its number of tokens; each slot keeps the word put there last."""

    def __init__(self, slots: int):
        self.marks, self.sizes = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)

    def put(self, marks: np.ndarray, sizes: np.ndarray) -> None:
        at = marks % np.uint64(len(self.marks))
        at, last = np.unique(at[::-1], return_index=True)
        self.marks[at], self.sizes[at] = marks[::-1][last], sizes[::-1][last]

    def find(self, marks: np.ndarray) -> np.ndarray:
        """Tokens of each word, -1 where it is unknown."""
        at = marks % np.uint64(len(self.marks))
        return np.where(self.marks[at] == marks, self.sizes[at], -1)


class TokenCounter:
    """A tokenizer and the token counts of the words it met."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = Lengths(CACHE_SLOTS)
        added = [token["content"].encode() for token in json.loads(tokenizer)["added_tokens"]]
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None

    def tokenize(self, strings: list[str]) -> list[int]:
        return [len(found.ids) for at in range(0, len(strings), AT_ONCE)
                for found in self.tokenizer.encode_batch_fast(strings[at:at + AT_ONCE], add_special_tokens=False)]

    def count(self, texts: Texts, frequent: Lengths) -> np.ndarray:
        """Tokens of each text."""
        words = cut_words(texts)
        marks = words.fingerprints()
        sizes = frequent.find(marks)
        missed = np.flatnonzero(sizes < 0)
        sizes[missed] = self.cache.find(marks[missed])
        missed = missed[sizes[missed] < 0]
        raw = texts.data.tobytes()
        if len(missed):
            new, first, which = np.unique(marks[missed], return_index=True, return_inverse=True)
            at = missed[first]
            found = np.array(self.tokenize([raw[a:b].decode("utf-8") for a, b in
                                            zip(words.starts[at].tolist(), words.ends[at].tolist())]), np.int32)
            self.cache.put(new, found)
            sizes[missed] = found[which]
        counts = sums(sizes.astype(np.int64), words.offsets)
        if self.added and self.added.search(raw):  # these strings are one token each, whatever they touch
            cuts = texts.offsets.tolist()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if self.added.search(raw, a, b):
                    counts[i] = self.tokenize([raw[a:b].decode("utf-8")])[0]
        return counts


@functools.lru_cache(maxsize=1)
def counter_of(tokenizer: str) -> TokenCounter:
    """A worker process keeps the last tokenizer and its words from task to task."""
    return TokenCounter(tokenizer)


def one_text(text: str) -> Texts:
    data = np.frombuffer(text.encode(), np.uint8)
    return Texts(0, data, np.array([0, len(data)]))


def frequent_lengths(tokenizer: str) -> Lengths:
    """Token counts of the words that the vocabulary holds whole, in lower case and capitalised."""
    counter = counter_of(tokenizer)
    if counter.count(one_text(PROBE), Lengths(1)).tolist() != counter.tokenize([PROBE]):
        raise ValueError("the tokenizer does not treat words apart, so their counts do not add up")
    model = json.loads(tokenizer)["model"]
    ends = model.get("end_of_word_suffix") or ""
    whole = {token.removesuffix(ends) for token in model["vocab"] if token.endswith(ends) and token.isascii()}
    text = " ".join(sorted(whole | {word.capitalize() for word in whole}))
    words = cut_words(one_text(text))
    strings = [text[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist())]
    table = Lengths(FREQUENT_SLOTS)
    table.put(words.fingerprints(), np.array(counter.tokenize(strings), np.int32))
    return table


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text: ``doc_id`` (the key), ``n_bytes`` of its UTF-8 form and ``n_tokens``.

    ``tokenizer`` is the content of a ``tokenizers`` file whose tokens drop white space.  No
    begin, end or padding tokens are added; added tokens standing in a text count as one.

    Null and empty texts have no bytes and no tokens.  Repeated rows are counted each, an
    empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, frequent_lengths(tokenizer)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        counter = counter_of(definition)
        for batch in batches:
            for texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(texts.offsets)),
                     pa.array(counter.count(texts, frequent))], names=["doc_id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, source.selectExpr("doc_id", "0L AS n_bytes", "0L AS n_tokens").schema)
