"""How far the sources of a language differ in their choice of words.

Equal texts of a language are put together first, with the number of copies that each
source has, so a text is cut into terms once however often it was copied.  Its terms then
count once per copy.  Two sources are compared by their terms' shares, given in parts per
billion: ``(p - q)**2 / q`` rounded down, summed over the terms that the language keeps.

Most terms occur in few sources.  For a pair of sources, a term that neither has always
adds the same, and one that only one of them has adds an amount that depends on its count
alone.  So sums over all terms start from those amounts, and only terms that both sources
have are looked at pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import stage
from .words import slices, word_bytes

BILLION = 1_000_000_000
TERM_DOCUMENTS = 3     # a language keeps terms that so many of its documents hold
SHOWN_TERMS = 200
SLICE = 4 << 20
HELD_ROWS = 1 << 21    # counts that a task adds up before it passes them on
# Letters: the ASCII ones and every byte of other characters.
LETTERS = word_bytes(bytes(c for c in range(128) if not chr(c).isalpha()))

COPIES = "lang STRING, source STRING, text STRING, copies BIGINT"
COUNTS = "lang STRING, source STRING, term STRING, docs BIGINT, n BIGINT"


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the equal rows of a batch, with their number."""
    keys = ["lang", "source", "text"]
    for batch in batches:
        found = pa.Table.from_batches([batch]).group_by(keys).aggregate([([], "count_all")])
        yield from found.select([*keys, "count_all"]).rename_columns([*keys, "copies"]).to_batches()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms per language and source, where rows of equal texts follow each other.

    ``docs`` is the number of documents that hold the term and ``n`` how often they do.
    """
    held, keys = [], ["lang", "source", "term"]

    def added_up() -> Iterator[pa.RecordBatch]:
        sums = pa.concat_tables(held).group_by(keys).aggregate([("docs", "sum"), ("n", "sum")])
        held.clear()
        yield from sums.select([*keys, "docs_sum", "n_sum"]).rename_columns([*keys, "docs", "n"]).to_batches()

    for table in slice_terms(batches):
        held.append(table)
        if sum(map(len, held)) > HELD_ROWS:
            yield from added_up()
    if held:
        yield from added_up()


def slice_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The counts of one slice of texts after another."""
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.ones(batch.num_rows, dtype=bool)
        for name in ("lang", "text"):
            column = batch.column(name)
            same = pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[1:] = same & new[1:]
        new[1:] = ~new[1:]
        first_rows = np.append(np.flatnonzero(new), batch.num_rows)
        for texts in slices(batch.column("text").filter(pa.array(new)), SLICE):
            cuts = first_rows[texts.first:texts.first + len(texts) + 1]
            rows = batch.slice(cuts[0], cuts[-1] - cuts[0])
            words = texts.find_words(LETTERS)
            marks, first, which = np.unique(words.fingerprints(True), return_index=True, return_inverse=True)
            if not len(marks):
                continue
            owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
            found, times = np.unique(owner * len(marks) + which, return_counts=True)
            owner, term = np.divmod(found, len(marks))
            begins = np.searchsorted(owner, np.arange(len(texts) + 1))
            # Every row takes the terms of its text, as often as it has copies.
            text = np.repeat(np.arange(len(texts)), np.diff(cuts))
            sizes = np.diff(begins)[text]
            at = np.repeat(begins[text] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row = np.repeat(np.arange(rows.num_rows), sizes)
            copies = rows.column("copies").to_numpy()[row]
            langs, sources = (rows.column(name).dictionary_encode() for name in ("lang", "source"))
            sums = pa.table({"lang": langs.indices.take(pa.array(row)), "source": sources.indices.take(pa.array(row)),
                             "term": term[at], "docs": copies, "n": copies * times[at]}) \
                     .group_by(["lang", "source", "term"]).aggregate([("docs", "sum"), ("n", "sum")])
            raw = texts.data.tobytes().lower()
            terms = pa.array([raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())],
                             pa.binary()).cast(pa.string())
            yield pa.table({"lang": langs.dictionary.take(sums["lang"]), "source": sources.dictionary.take(sums["source"]),
                            "term": terms.take(sums["term"]), "docs": sums["docs_sum"], "n": sums["n_sum"]})


def share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (n + 1) / total)``, where the product may pass 64 bits."""
    left, found = n + 1, 0
    for _ in range(3):
        digits, left = np.divmod(left * 1000, total)
        found = found * 1000 + digits
    return found + 1


def share_sql(n: str, total: str) -> F.Column:
    """The same as :func:`share`, of columns."""
    return F.expr(f"1 + (CAST({n} + 1 AS DECIMAL(20, 0)) * {BILLION}) DIV CAST({total} AS DECIMAL(20, 0))")


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def add_distances(sums: np.ndarray, totals: np.ndarray, term: np.ndarray, source: np.ndarray, n: np.ndarray,
                  terms: int) -> None:
    """Add the distances of all pairs of sources over some terms to ``sums`` (a row for each p, a column for each q).

    ``term``, ``source`` and ``n`` are the counts above 0; ``totals`` is what each source's shares refer to.
    """
    none = share(np.zeros_like(totals), totals)
    p = share(n, totals[source])
    apart = distance(none[:, None], none)
    sums += terms * apart
    held = np.zeros(terms, dtype=np.int64)
    for a in range(len(totals)):
        own = source == a
        values, times = np.unique(p[own], return_counts=True)
        # Terms of a, as if no other source had them: a's share against each other one's, and the reverse.
        sums[a] += ((distance(values[:, None], none) - apart[a]) * times[:, None]).sum(axis=0)
        sums[:, a] += ((distance(none, values[:, None]) - apart[:, a]) * times[:, None]).sum(axis=0)
        # Then what differs where another source has the term too.
        held[term[own]] = p[own]
        both = np.flatnonzero(held[term])
        mine, theirs, b = held[term[both]], p[both], source[both]
        np.add.at(sums[a], b, distance(mine, theirs) - distance(mine, none[b]) - distance(none[a], theirs) + apart[a, b])
        held[term[own]] = 0


def pair_sums(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): distances between sources over the terms of ``kept``.

    Every task holds the sums of all pairs, which are as many as the result has rows.
    """
    known: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        names, totals = known.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        totals.append(row["n"] + row["terms"])
    shared = kept.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                names, totals = shared.value[lang]
                entries = batch.filter(pc.equal(batch.column("lang"), lang)).column("counts")
                counts = entries.flatten()
                into = sums.setdefault(lang, np.zeros((len(names), len(names)), dtype=np.int64))
                add_distances(into, np.array(totals), np.repeat(np.arange(len(entries)), pc.list_value_length(entries)),
                              pc.index_in(counts.field("source"), pa.array(names)).to_numpy(),
                              counts.field("n").to_numpy(), len(entries))
        for lang, values in sums.items():
            names = shared.value[lang][0]
            yield pa.RecordBatch.from_pydict({"lang": [lang] * values.size, "source": np.repeat(names, len(names)),
                                              "item": np.tile(names, len(names)), "value": values.ravel()})

    return (kept.select("lang", "counts").mapInArrow(run, "lang STRING, source STRING, item STRING, value BIGINT")
                .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every other source
    of the language by its distance; part ``term`` the ``SHOWN_TERMS`` terms that the source
    uses most beyond the language's own share.  The largest value is first, ties go by item.

    A term is a run of letters and characters outside ASCII, with A-Z in lower case.  Null
    texts, languages and sources count as empty ones.  Repeated rows count each, a source
    without terms is still compared, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to)
                         for name, to in ((lang, "lang"), (source, "source"), (text, "text"))))
    copies = (docs.mapInArrow(collapse, COPIES).withColumn("near", F.xxhash64("lang", "text")).repartition("near")
                  .sortWithinPartitions("near", "lang", "text").drop("near"))
    # Dealt by term, so that one shuffle serves both sums.
    counts = (copies.mapInArrow(count_terms, COUNTS).repartition("lang", "term")
                    .groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    kept = stage(counts.groupBy("lang", "term")
                       .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
                       .where(F.col("docs") >= TERM_DOCUMENTS), "terms")
    uses = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = stage(docs.select("lang", "source").distinct()
                       .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
                       .join(languages, "lang", "left").na.fill(0), "sources")

    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(pair_sums(kept, groups), ["lang", "source", "item"], "left").na.fill(0, ["value"])
    terms = (uses.join(groups.withColumnRenamed("n", "total"), ["lang", "source"])
                 .withColumn("p", share_sql("n", "total + terms")).withColumn("q", share_sql("lang_n", "lang_total + terms"))
                 .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV q").alias("value")))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= SHOWN_TERMS))
