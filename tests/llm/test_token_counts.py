"""Token counts against the tokenizer itself."""

import os
import random

import pytest

from shelfwise.llm import jobs
from shelfwise.llm.token_counts import count_tokens

ODD = ["ab", "T", "'s", "'d", "re", "'ll", "1", "2", ",", ".", "-!?", "\n", "ṯ", "̌", "́", "é", "ß",
       "İ", "Σ", "中文", "J̌", " ", " ", "\x1f", "\x85", "\x00", "²", "٣", "<|>",
       "\U0001f600", "️", "̸", "=", " ", " the ", "<|endoftext|>", "<|startoftext|>", "</w>", "ing"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def plain_counts(definition, texts):
    from tokenizers import Tokenizer
    found = Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [len(f.ids) for f in found]


def test_counts_equal_the_tokenizer(spark, definition):
    draw = random.Random(3)
    texts = ["".join(draw.choices(ODD, k=draw.randint(0, 25))) for _ in range(4000)] + [None, "", " ", "x" * 300_000, "a b " * 200_000]
    texts += texts[:50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").selectExpr("*", "'old' AS n_tokens").repartition(6)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, definition).collect()}
    want = zip((len((t or "").encode()) for t in texts), plain_counts(definition, texts))
    assert got == dict(enumerate(want))
    assert count_tokens(docs.limit(0), definition).count() == 0


def test_counts_of_given_documents(spark, data_root, definition):
    folder = os.path.join(data_root, "odd")
    docs = [(r["doc_id"], r["text"]) for r in jobs.read(spark, folder, "documents").collect()]
    counts = plain_counts(definition, [t for _, t in docs])
    want = sorted((k, len((t or "").encode()), n, n > 2048) for (k, t), n in zip(docs, counts))
    assert sorted(map(tuple, jobs.document_tokens(spark, folder).collect())) == want


def test_a_tokenizer_that_keeps_spaces_is_refused(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="apart"):
            count_tokens(spark.createDataFrame([], "doc_id BIGINT, text STRING"), file.read())
