"""Tell the language of a text with a convolutional network over its bytes.

Texts are cut into windows of ``WINDOW`` bytes.  Filters of two and three bytes slide
over a window, the strongest answer of each is kept, and a softmax turns these into
probabilities.  A text's are the mean over its windows, weighted by their length.  Bytes
are first folded to 80 symbols, so a trained filter's answers fit in a table and a
convolution is one look-up for each position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import Texts, slices

WINDOW = 256
# First bytes of UTF-8 letters where another script or part of one begins: accented Latin (three),
# Greek (two), Cyrillic (three with Armenian), Hebrew, Arabic, Indic and Thai, Georgian and others,
# punctuation, kana, Han, Hangul, compatibility forms, and all beyond.
SCRIPTS = [0xC3, 0xC4, 0xC6, 0xCE, 0xCF, 0xD0, 0xD1, 0xD2, 0xD6, 0xD8, 0xE0, 0xE1, 0xE2, 0xE3, 0xE4, 0xEA, 0xEE, 0xF0]
SYMBOLS = 62 + len(SCRIPTS)
FILTERS = 16              # of each width
WIDTHS = (2, 3)
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 6
STEPS = 400
BATCH = 128

UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Space 0, letters 1-26 in either case, digits 27, signs 28, then later and first bytes of other letters."""
    table = np.full(256, 28, dtype=np.uint8)
    table[:33] = 0
    table[48:58] = 27
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:192] = 29 + np.arange(64) % 32   # continuation bytes; Latin capitals fold to small letters
    table[192:] = 61 + np.searchsorted(SCRIPTS, np.arange(192, 256), side="right")
    return table


SYMBOL_OF = _symbols()


class ByteNetwork:
    """Filters, their offsets, and the softmax layer; ``languages`` names the outputs."""

    def __init__(self, languages: list[str]):
        draw = np.random.default_rng(0)
        self.languages = languages
        self.weights = {f"filter{w}": draw.normal(0, 0.3, (w, SYMBOLS, FILTERS)) for w in WIDTHS}
        self.weights["out"] = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages)))
        self.weights["bias"] = np.zeros(len(languages))

    def fit(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Adam on the cross-entropy of mini-batches."""
        draw = np.random.default_rng(1)
        means = {k: np.zeros_like(v) for k, v in self.weights.items()}
        squares = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            at = draw.integers(0, len(windows), BATCH)
            for name, slope in self._slopes(windows[at], targets[at]).items():
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.01 * (slope**2 - squares[name])
                rate = 0.02 * (1 - step / (STEPS + 1))
                self.weights[name] -= rate * (means[name] / (1 - 0.9**step)) / (
                    np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8)

    def _slopes(self, windows: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        pooled, places = [], []
        for width in WIDTHS:
            filters = self.weights[f"filter{width}"]
            answers = sum(filters[k][windows[:, k:WINDOW - width + 1 + k]] for k in range(width))
            places.append(answers.argmax(axis=1))
            pooled.append(np.take_along_axis(answers, places[-1][:, None], axis=1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = softmax(hidden @ self.weights["out"] + self.weights["bias"])
        error[np.arange(len(targets)), targets] -= 1
        error /= len(targets)
        slopes = {"out": hidden.T @ error + 1e-4 * self.weights["out"], "bias": error.sum(axis=0)}
        back = (error @ self.weights["out"].T) * (hidden > 0)
        for i, width in enumerate(WIDTHS):
            slope = np.zeros_like(self.weights[f"filter{width}"])
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(width):
                seen = np.take_along_axis(windows, places[i] + k, axis=1)
                np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), own)
            slopes[f"filter{width}"] = slope
        return slopes

    def tabulate(self) -> None:
        """Each filter's answer to every run of symbols it can meet."""
        self.tables = []
        for width in WIDTHS:
            table = np.zeros((1, FILTERS))
            for part in self.weights[f"filter{width}"]:
                table = (table[:, None] + part[None]).reshape(-1, FILTERS)
            self.tables.append(table.astype(np.float32))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(windows), 64):
            part = windows[at:at + 64].astype(np.int32)
            runs, pooled = part, []
            for width, table in zip(WIDTHS, self.tables):
                runs = runs[:, :-1] * SYMBOLS + part[:, width - 1:]
                pooled.append(table[runs].max(axis=1))
            out.append(softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights["out"] + self.weights["bias"]))
        return np.concatenate(out)


def softmax(rows: np.ndarray) -> np.ndarray:
    rows = np.exp(rows - rows.max(axis=1, keepdims=True))
    return rows / rows.sum(axis=1, keepdims=True)


def cut_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all windows, the text of each, and how many bytes it holds; the last is filled with spaces."""
    sizes = np.diff(texts.offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = (np.cumsum(counts) - counts) * WINDOW
    windows = np.zeros(int(counts.sum()) * WINDOW, dtype=np.uint8)
    windows[np.arange(len(texts.data)) + np.repeat(starts - texts.offsets[:-1], sizes)] = SYMBOL_OF[texts.data]
    held = np.full(len(owner), WINDOW)
    last = (np.cumsum(counts) - 1)[sizes > 0]
    held[last] = sizes[sizes > 0] - (counts[sizes > 0] - 1) * WINDOW
    return windows.reshape(-1, WINDOW), owner, held


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> ByteNetwork | None:
    """Train on up to ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a hash of their key.

    Of each text the network sees up to ``WINDOWS_PER_TEXT`` windows, evenly spread over it.
    Rows without a language or text are passed over; None if nothing is left.
    """
    known = docs.select(F.col(key).alias("of"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text <> ''")
    # About four times as many as needed are ranked, however many texts a language has.
    drawn = F.xxhash64("of") / 2.0**64 + 0.5
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))  # a row per language, as the network has outputs
    few = known.select("of", "lang").join(F.broadcast(counts), "lang").where(drawn * F.col("n") <= 4 * TEXTS_PER_LANGUAGE)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("of"), "of")
    chosen = few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    sample = known.join(F.broadcast(chosen.select("of")), "of", "left_semi").select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for texts in slices(batch.column(1)):
                windows, owner, _ = cut_windows(texts)
                first = np.searchsorted(owner, owner)
                total = np.bincount(owner, minlength=len(texts))[owner]
                # Evenly spread over the whole text.
                at = np.flatnonzero((np.arange(len(owner)) - first) % np.maximum(1, -(-total // WINDOWS_PER_TEXT)) == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[texts.first + i] for i in owner[at]], pa.string()),
                     pa.array([windows[i].tobytes() for i in at], pa.binary())], names=["lang", "window"])

    rows = sorted((r["lang"], bytes(r["window"])) for r in sample.mapInArrow(run, "lang STRING, window BINARY").collect())
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    targets = np.searchsorted(languages, [r[0] for r in rows])
    windows = np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(-1, WINDOW).astype(np.int64)
    # Every language is shown equally often, however many windows it has.
    share = max(np.bincount(targets))
    even = np.concatenate([np.resize(np.flatnonzero(targets == i), share) for i in range(len(languages))])
    network = ByteNetwork(languages)
    network.fit(windows[even], targets[even])
    return network


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every row, by its whole text alone.

    A null or empty text, or one without any letter, is ``und`` with score 0; so is every text
    without a network.  All given columns stay, but for those named like the new ones.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.5)).schema
    if network is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        network.tabulate()
        names = np.array(network.languages, dtype=object)
        for batch in batches:
            for texts in slices(batch.column(at)):
                part = batch.slice(texts.first, len(texts))
                windows, owner, held = cut_windows(texts)
                sums = np.zeros((len(texts), len(names)))
                if len(windows):
                    np.add.at(sums, owner, network.probabilities(windows) * held[:, None])
                sums /= np.maximum(np.diff(texts.offsets), 1)[:, None]
                lettered = np.fromiter((has_letter(t.as_py() or "") for t in part.column(at)), bool, len(part))
                best = np.where(lettered, names[sums.argmax(axis=1)], UNKNOWN)
                score = np.where(lettered, np.minimum(sums.max(axis=1), 1.0), 0.0)
                yield (part.append_column("lang_pred", pa.array(best, pa.string()))
                           .append_column("score", pa.array(score)))

    return docs.mapInArrow(run, schema)
