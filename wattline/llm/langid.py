"""Language identification with character models.

Each language has an interpolated Kneser-Ney model of the characters in a word.
The counts of all languages lie in one sorted array of n-gram hashes per order,
with a column for each language, so a text is scored for all of them in one look.
The language with the lowest cross-entropy per character wins. A text is rejected
if that cross-entropy is far above what held-out texts of the language have.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.shared import text_batches

ORDER = 5
LETTERS = re.compile(r"[^\W\d_]+")
# A word's end and start, also as the context of its first letter.
BORDER = " "
# How many held-out standard deviations a text may lie above its language's mean.
MARGIN = 6.0
# Characters beyond which more text adds no confidence, as they aren't independent.
EVIDENCE = 40
# Characters of words whose costs a task remembers.
KNOWN_CHARS = 1_000_000
# Characters that are scored at once; each takes about a hundred bytes while it is.
SCORED_CHARS = 250_000
UNKNOWN = "und"


def words(text: str) -> list[str]:
    """The runs of letters in ``text``, in lower case."""
    return LETTERS.findall(text.lower())


def _characters(of: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all words with borders around each, and each one's place in its word."""
    joined = BORDER + BORDER.join(of) + BORDER
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    borders = np.flatnonzero(codes == ord(BORDER))
    before = np.zeros(len(codes), dtype=np.int64)
    before[borders[1:]] = borders[:-1]
    inner = codes != ord(BORDER)
    before[inner] = np.repeat(borders[:-1], np.diff(borders) - 1)
    return codes, np.arange(len(codes)) - before


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each length from 0 to ORDER, the hash of so many characters up to each place."""
    out = [np.zeros(len(codes), dtype=np.uint64)]
    for n in range(1, ORDER + 1):
        shifted = np.concatenate([np.zeros(n - 1, dtype=np.uint64), codes[: len(codes) - n + 1]])
        mixed = (out[-1] ^ (shifted + np.uint64(n << 32))) * np.uint64(0x9E3779B97F4A7C15)
        out.append(mixed ^ (mixed >> np.uint64(29)))
    return out


class LanguageModels:
    """Kneser-Ney models of several languages; made by ``fit``."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """``counts`` has the number of times each word occurs, by language."""
        self.languages = sorted(counts)
        self._forget()
        if not counts:
            return
        tables = [self._counted(counts[language]) for language in self.languages]
        self.grams, self.contexts = [], []
        size = len(set(chain.from_iterable(chain.from_iterable(c) for c in counts.values()))) + 2
        for n in range(1, ORDER + 1):
            self.grams.append(self._together([t[n - 1][:2] for t in tables], 0.0))
            self.contexts.append(self._together([t[n - 1][2:] for t in tables], 1.0))
        # What is left of the single characters is shared by all, known or not.
        self.floor = self.contexts[0][1][0] / size
        self.normal = {language: (math.inf, 0.0, 0.0) for language in self.languages}

    @staticmethod
    def _counted(counts: dict[str, int]) -> list[tuple]:
        """By length: n-grams with discounted shares, contexts with the weight of shorter ones."""
        codes, place = _characters(list(counts))
        weights = np.zeros(len(codes))
        ends = np.flatnonzero(codes == ord(BORDER))[1:]
        weights[1:] = np.repeat(np.array(list(counts.values()), dtype=float), np.diff(np.concatenate([[0], ends])))
        hashes = _hashes(codes)
        by_length, longer = [], None
        for n in range(ORDER, 0, -1):
            # A gram has n characters, or fewer if it starts with the word's border.
            valid = np.flatnonzero(place >= n - 1)
            valid = valid[valid > 0]
            grams, first, at = np.unique(hashes[n][valid], return_index=True, return_inverse=True)
            n_times = np.bincount(at, weights[valid], minlength=len(grams))
            if longer is not None:
                # Shorter n-grams count the different characters before them.
                kinds = np.zeros(len(grams))
                np.add.at(kinds, np.searchsorted(grams, hashes[n][longer]), 1)
                n_times = np.where(kinds > 0, kinds, n_times)
            longer = valid[first]
            contexts, of = np.unique(hashes[n - 1][longer - 1], return_inverse=True)
            once, twice = (n_times == 1).sum(), (n_times == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            total = np.bincount(of, n_times)
            kept = np.maximum(n_times - discount, 0) / total[of]
            by_length.append((grams, kept, contexts, 1 - np.bincount(of, kept)))
        return by_length[::-1]

    @staticmethod
    def _together(tables: list[tuple], missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([k for k, _ in tables]))
        values = np.full((len(keys), len(tables)), missing)
        for column, (own, of) in enumerate(tables):
            values[np.searchsorted(keys, own), column] = of
        return keys, values

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_chars = 0
        self.costs = np.zeros((0, len(self.languages)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "known_chars", "costs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    @staticmethod
    def _looked_up(table: tuple, keys: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
        return np.where((table[0][at] == keys)[:, None], table[1][at], missing)

    def word_costs(self, of: list[str]) -> np.ndarray:
        """The sum of -log p over each word's characters and its end, by language."""
        codes, place = _characters(of)
        hashes, chance = _hashes(codes), np.broadcast_to(self.floor, (len(codes), len(self.languages)))
        for n in range(1, ORDER + 1):
            rows = np.flatnonzero(place >= n - 1)
            rows = rows[rows > 0]
            now = self._looked_up(self.grams[n - 1], hashes[n][rows], 0.0)
            if n > 1:
                now += self._looked_up(self.contexts[n - 1], hashes[n - 1][rows - 1], 1.0) * chance[rows]
            else:
                now += self.floor
            chance = chance.copy()
            chance[rows] = now
        cost = -np.log(chance[1:])
        ends = np.flatnonzero(codes[1:] == ord(BORDER))
        return np.add.reduceat(cost, np.concatenate([[0], ends[:-1] + 1]), axis=0)

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's cross-entropy per character by language, and its characters."""
        if self.known_chars > KNOWN_CHARS:
            self._forget()
        rows = [words(text) for text in texts]
        if new := sorted(set(chain.from_iterable(rows)).difference(self.known)):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.known_chars += sum(map(len, new))
            ends = np.cumsum([len(word) for word in new])
            cuts = np.unique(np.searchsorted(ends, np.arange(SCORED_CHARS, ends[-1] + SCORED_CHARS, SCORED_CHARS), "right").clip(1, len(new)))
            self.costs = np.concatenate([self.costs, *(self.word_costs(new[a:b]) for a, b in zip([0, *cuts], [*cuts, len(new)]) if a < b)])
        counts = np.array([len(row) for row in rows])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(rows)), dtype=np.int64)
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        full = np.flatnonzero(counts)
        if len(full):
            starts = (np.cumsum(counts) - counts)[full]
            sums[full] = np.add.reduceat(self.costs[at], starts, axis=0)
            sizes[full] = [sum(map(len, rows[i])) + len(rows[i]) for i in full.tolist()]
        return sums / np.maximum(sizes, 1)[:, None], sizes

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Learn from held-out texts how high the entropy of each language's own texts is."""
        found, sizes = self.entropies(texts)
        for column, language in enumerate(self.languages):
            own = np.array([name == language for name in languages], dtype=bool) & (sizes > 0)
            if own.sum() >= 5:
                mean = np.average(found[own, column], weights=sizes[own])
                spread = (found[own, column] - mean) ** 2 / (1 + EVIDENCE / sizes[own])
                # A text isn't rejected while it is closer to its language than foreign texts are.
                foreign = ~own & (sizes > 0)
                middle = (mean + found[foreign, column].mean()) / 2 if foreign.any() else 0.0
                self.normal[language] = (mean, math.sqrt(spread.mean()), middle)

    def predict(self, texts: list[str]) -> list[tuple[str, float, float, bool]]:
        """Each text's language, confidence, cross-entropy, and whether it is accepted."""
        if not self.languages:
            return [(UNKNOWN, 0.0, None, False)] * len(texts)
        found, sizes = self.entropies(texts)
        best = found.argmin(axis=1)
        lowest = found[np.arange(len(texts)), best]
        evidence = np.minimum(sizes, EVIDENCE)
        score = 1 / np.exp(-(found - lowest[:, None]) * evidence[:, None]).sum(axis=1)
        out = []
        for i, (language, size) in enumerate(zip(best.tolist(), sizes.tolist())):
            if not size:
                out.append((UNKNOWN, 0.0, None, False))
                continue
            mean, deviation, middle = self.normal[self.languages[language]]
            most = max(middle, mean + MARGIN * deviation * math.sqrt(1 + EVIDENCE / size))
            out.append((self.languages[language], float(score[i]), float(lowest[i]), bool(lowest[i] <= most)))
        return out


def fit(labelled: DataFrame, per_language: int = 400, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Models of every language in ``labelled``, from up to ``per_language`` whole texts of each.

    The texts are those with the smallest hashes. One in five is held out of the
    counts, to calibrate rejection. Rows with null text or language, or without a
    letter, are passed over. Models of no language at all take every text for ``und``.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}"))).withColumn("key", F.xxhash64("text"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    last = rows.select("lang", "key").withColumn("n", first).where(F.col("n") <= per_language).groupBy("lang").agg(F.max("key"))
    limits = dict(last.collect())
    if not limits:
        return LanguageModels({})
    limit = F.element_at(F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in limits.items())), F.col("lang"))
    sample = rows.where(F.col("key") <= limit).dropDuplicates(["lang", "key"]).withColumn("held", F.pmod("key", F.lit(5)) == 0)
    letters = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    counted = sample.where(~F.col("held")).select("lang", letters.alias("word")).groupBy("lang", "word").count()
    counts: dict[str, dict[str, int]] = {}
    for language, word, n in counted.toLocalIterator():
        counts.setdefault(language, {})[word] = n
    held = sample.where(F.col("held")).select("text", "lang").collect()
    for text, language in held:  # a language may have no other text
        if language not in counts:
            counts[language] = {word: 1 for word in words(text)}
    models = LanguageModels(counts)
    models.calibrate([text for text, _ in held], [language for _, language in held])
    return models


FOUND = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("entropy", T.DoubleType()), T.StructField("accepted", T.BooleanType()),
])


def identify(docs: DataFrame, models: LanguageModels, keep: list[str], text_col: str = "text") -> DataFrame:
    """The language of each whole text: ``own``, a struct of the ``keep`` columns, and

    lang_pred, score (0 to 1), entropy (in nats per character) and accepted. A text
    that is null or has no letter is ``und``, with score 0, and isn't accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kinds = [pa.string(), pa.float64(), pa.float64(), pa.bool_()]

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            whole = pa.RecordBatch.from_arrays([array], names=["text"])
            found = [f for batch in text_batches([whole], 0, SCORED_CHARS) for f in shared.value.predict([t or "" for t in batch.column(0).to_pylist()])]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)] if found else [pa.array([], kind) for kind in kinds]
            yield pa.StructArray.from_arrays(columns, names=FOUND.names)

    # Only texts go to Python and only what was found comes back; a filter doesn't score them again.
    scored = F.arrow_udf(run, FOUND).asNondeterministic()
    own = F.struct(*(F.col(f"`{name}`") for name in keep)).alias("own")
    return docs.select(own, scored(F.col(f"`{text_col}`")).alias("found")).select("own", "found.*")
