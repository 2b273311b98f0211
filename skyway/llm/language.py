"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model over character 4-grams.
The models sit in sorted arrays of hashed n-grams, one per order, with a column
per language, so one binary search scores a character for all languages. A text
belongs to the language with the lowest cross-entropy per character, and is
rejected when even that language explains it far worse than it explains the
texts known to be its own. Labelled texts are judged by models that have not
seen them, so garbage with a label can't vouch for itself.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyway.llm.batches import slices, with_results
from skyway.session import shared_dir

ORDER = 4
#: Letters fold into 63 symbols and everything else into 0, so an n-gram takes 6 bits a
#: character and a model holds at most 2**24 entries for a language, whatever the corpus.
SYMBOL_BITS = 6
DISCOUNT = 0.75
#: Short texts vary more: `SLACK / sqrt(characters)` nats are taken off a text's cross-entropy before it is judged.
SLACK = 6.0
#: A language accepts texts up to the value that `USUAL_SHARE` of its labelled texts stay under, plus `MARGIN` times the
#: distance of that value from their median. So up to a twentieth of a language's labelled texts may be garbage.
USUAL_SHARE, MARGIN = 0.95, 8.0
#: A language with fewer labelled texts than this in either half of the corpus is learned from all of them for both halves.
LEAST_TEXTS = 20


def _symbol_table() -> np.ndarray:
    """Symbol of each character: a-z take 1 to 26, other letters share 27 to 63."""
    letters = np.array([code for code in range(sys.maxunicode + 1) if chr(code).isalpha()])
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    table[letters] = np.where((letters >= 97) & (letters <= 122), letters - 96, 27 + letters % 37)
    return table


SYMBOLS = _symbol_table()


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 4-grams of the texts, one for each letter and word gap, and how many each text has.

    A text counts as lower case with one gap before each word; without letters it has none.
    """
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer("".join(f" {t}" for t in lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = SYMBOLS[codes]
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
    letter = symbols > 0
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # the gap before a word
    symbols, text = symbols[keep].astype(np.uint32), text[keep]
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams[back:] |= symbols[:-back] << np.uint32(SYMBOL_BITS * back)
    counts = np.bincount(text, minlength=len(texts))
    if len(grams):  # n-grams don't reach into the text before
        start = np.cumsum(counts) - counts
        for offset in range(ORDER - 1):
            first = start[counts > offset] + offset
            grams[first] &= np.uint32((1 << SYMBOL_BITS * (offset + 1)) - 1)
    return grams, counts


def count_grams(labelled: DataFrame) -> DataFrame:
    """Counts `n` of each hashed 4-gram `gram` for each `lang` and `half`, over whole texts; gram -1 counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int], pd.Series] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                grams, counts = _grams(part.column("text").to_pylist())
                keys = pd.MultiIndex.from_arrays([part.column("lang").to_pylist(), part.column("half").to_pylist()])
                group, groups = keys.factorize()
                owner = np.repeat(group, counts)
                for i, key in enumerate(groups):
                    found, n = np.unique(grams[owner == i], return_counts=True)
                    new = pd.Series(np.append(n, (counts[group == i] > 0).sum()), index=np.append(found.astype(np.int64), -1))
                    total[key] = total[key].add(new, fill_value=0) if key in total else new
        for (lang, half), n in total.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(n), pa.string()), "half": pa.array([half] * len(n), pa.int32()),
                "gram": n.index.to_numpy().astype(np.int64), "n": n.to_numpy().astype(np.int64)})

    counts = labelled.select("lang", "half", "text").mapInArrow(run, "lang string, half int, gram long, n long")
    return counts.groupBy("lang", "half", "gram").agg(F.sum("n").alias("n"))


class LanguageModels:
    """Interpolated Kneser-Ney models of several languages over the same sorted arrays."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        column = {lang: i for i, lang in enumerate(self.languages)}
        width = len(self.languages)
        grams, row = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
        table = np.zeros((len(grams), width))
        table[row, counts["lang"].map(column).to_numpy(np.int64)] = counts["n"]
        #: keys, log-probabilities and back-off weights of orders 1 to ORDER
        self.keys, self.log_p, self.contexts, self.back_off = [], [], [], []

        levels = [(grams, table)]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters that come before
            longer, seen = levels[-1]
            keys, row = np.unique(longer & ((1 << SYMBOL_BITS * order) - 1), return_inverse=True)
            before = np.zeros((len(keys), width))
            np.add.at(before, row, seen > 0)
            levels.append((keys, before))

        lower = np.full((1, width), 1 / (1 << SYMBOL_BITS))  # every symbol alike
        lower_row = None
        for order, (keys, seen) in enumerate(reversed(levels), 1):
            contexts, row = np.unique(keys >> SYMBOL_BITS, return_inverse=True)
            total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(total, row, seen)
            np.add.at(kinds, row, seen > 0)
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if order > 1:
                lower_row = np.searchsorted(self.keys[-1], keys & ((1 << SYMBOL_BITS * (order - 1)) - 1))
            below = lower if lower_row is None else np.exp(self.log_p[-1])[lower_row]
            p = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[row], 1) + weight[row] * below
            self.keys.append(keys)
            self.log_p.append(np.log(p))
            self.contexts.append(contexts)
            self.back_off.append(np.log(weight))

    def score(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each n-gram's last character after the others: a row each, a column per language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), -np.log(1 << SYMBOL_BITS))
        keys = self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = self.log_p[order - 1][at]
        unseen = np.flatnonzero(keys[at] != grams)
        if len(unseen):
            missing = grams[unseen]
            contexts = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(contexts, missing >> SYMBOL_BITS), len(contexts) - 1)
            weight = np.where((contexts[at] == missing >> SYMBOL_BITS)[:, None], self.back_off[order - 1][at], 0.0)
            found[unseen] = weight + self.score(missing & ((1 << SYMBOL_BITS * (order - 1)) - 1), order - 1)
        return found

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and the number of characters scored."""
        grams, counts = _grams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(counts)
        if len(filled):
            starts = (np.cumsum(counts) - counts)[filled]
            total[filled] = np.add.reduceat(self.score(grams.astype(np.int64)), starts, axis=0)
        return -total / np.maximum(counts, 1)[:, None], counts


def _half() -> Column:
    """1 or 2 by the text alone, so that copies of a text share a half."""
    return F.when(F.xxhash64("text") % 2 == 0, 1).otherwise(2)


def train(labelled: DataFrame) -> list[LanguageModels]:
    """Models of every `lang` in `labelled` (columns text and lang): from all its texts, from half 2 and from half 1.

    So a text of half 1 or 2 finds the models that have not seen it under that
    number. Rows with a null in either column are left out. Without a labelled
    text that has a letter, the models know no language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = count_grams(labelled.select("text", "lang", _half().alias("half"))).toPandas()
    texts = counts[counts["gram"] < 0].pivot_table(index="lang", columns="half", values="n", aggfunc="sum")
    rare = texts.index[texts.reindex(columns=[1, 2]).fillna(0).min(axis=1) < LEAST_TEXTS]
    counts = counts[counts["gram"] >= 0]
    seen = [counts["half"] != unseen for unseen in (0, 1, 2)]
    return [LanguageModels(counts[own | counts["lang"].isin(rare)].groupby(["lang", "gram"], as_index=False)["n"].sum()) for own in seen]


def predict(docs: DataFrame, models: list[LanguageModels], unseen_by: Column | None = None) -> DataFrame:
    """`docs` with `lang_pred`, `score` and `entropy` for each whole text.

    `lang_pred` is `und` for a null text, one without a letter, or any text if
    the models know no language; then score is 0 and entropy null. Of languages
    that fit equally well the first by name is taken. `score` is the chosen
    language's share of the per-character probabilities of all languages.
    `unseen_by` numbers the models that judge a text, by default those of all texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        models = shared.value

        def predict_texts(texts, numbers):
            lang, score, fit = np.full(len(texts), "und", object), np.zeros(len(texts)), np.full(len(texts), None, object)
            for number in set(numbers):
                own = np.flatnonzero(np.array(numbers) == number)
                if not models[number].languages:
                    continue
                entropy, counts = models[number].entropies([texts[i] for i in own])
                own, entropy, counts = own[counts > 0], entropy[counts > 0], counts[counts > 0]
                best = entropy.argmin(axis=1)
                least = entropy[np.arange(len(own)), best]
                lang[own] = np.array(models[number].languages, object)[best]
                score[own] = 1 / np.exp(least[:, None] - entropy).sum(axis=1)
                fit[own] = least - SLACK / np.sqrt(counts)
            return [pa.array(lang, pa.string()), score, pa.array(fit, pa.float64())]

        return predict_texts

    numbered = docs.withColumn("_models", F.lit(0) if unseen_by is None else unseen_by)
    return with_results(numbered, "lang_pred string, score double, entropy double", start, "text", "_models").drop("_models")


def rejection_limits(predicted: DataFrame) -> dict[str, float]:
    """The highest `entropy` each language accepts, from all texts whose `lang` agrees with the prediction."""
    rows = (
        predicted.where("lang = lang_pred")
        .groupBy("lang_pred")
        .agg(F.percentile_approx("entropy", F.array(F.lit(0.5), F.lit(USUAL_SHARE)), F.lit(10_000)).alias("fit"))
        .collect()
    )  # one row per learned language
    return {lang: usual + MARGIN * (usual - median) for lang, (median, usual) in rows}


def with_rejection(predicted: DataFrame, limits: dict[str, float]) -> DataFrame:
    """`predicted` with `rejected`: no language found, or a far worse fit than the texts of that language have.

    A language without a limit rejects nothing.
    """
    rejected = F.col("lang_pred") == "und"
    for lang, limit in limits.items():
        rejected |= (F.col("lang_pred") == lang) & (F.col("entropy") > limit)
    return predicted.withColumn("rejected", F.coalesce(rejected, F.lit(False)))


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Language of every document, learned only from the two thirds of them that are not held out.

    A document is held out if the CRC-32 of its id as text leaves 1 when divided
    by 3. Without a labelled text every document is `und` and rejected.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    )
    models = train(docs.where(~F.col("held_out")))
    predicted = predict(docs, models, F.when(F.col("held_out"), 0).otherwise(_half())).drop("text").checkpoint()
    return with_rejection(predicted, rejection_limits(predicted.where(~F.col("held_out")))).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with the columns of `docs`; the others go.

    Null texts and those without a letter go, too. If no document has a label,
    no language is known and all documents stay.
    """
    shared_dir(docs.sparkSession)
    models = train(docs)
    if not models[0].languages:
        return docs
    whole = docs.select(F.struct("*").alias("_doc"), "text", "lang")
    judged = predict(whole, models, _half()).drop("text").checkpoint()  # scoring a text costs more than storing it
    return with_rejection(judged, rejection_limits(judged)).where(~F.col("rejected")).select("_doc.*")
