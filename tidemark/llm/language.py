"""Language of whole texts: first the family, then the language within it.

Both steps use linear support vector machines trained one class against another on relative
frequencies of character n-grams.  A family's machines only have to tell its own, closely
related languages apart.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices
from tidemark.session import checkpoint_dir

# ISO 639-1 codes by language family; a code that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
FEATURE_BITS = 11
ROWS_PER_LANGUAGE = 600  # about so many texts of each language are learned from
UNKNOWN = "und"
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

_is_letter = np.zeros(0, bool)


def _letters() -> np.ndarray:
    global _is_letter
    if not len(_is_letter):
        _is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _is_letter


def gram_frequencies(text: str) -> np.ndarray:
    """Square roots of the relative frequencies of a text's hashed 1- to 3-letter n-grams.

    Anything but letters counts as one space between words.  All zero for a text without a letter.
    """
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[code]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    code, letter = np.where(letter, code, 32)[keep].astype(np.uint64), letter[keep]
    # multiply and keep the top bits: one, two and three letters in a row get hashes of their own
    first, second, third = (np.concatenate([np.full(k, 32, np.uint64), code])[:len(code)] * m for k, m in enumerate(_FACTORS))
    grams = np.concatenate([first[letter], first + second + np.uint64(1 << 62), first + second + third]) >> np.uint64(64 - FEATURE_BITS)
    counts = np.bincount(grams.astype(np.int64), minlength=1 << FEATURE_BITS)
    return np.sqrt(counts / np.float32(max(1, len(grams)))).astype(np.float32)


def fit_machine(rows: np.ndarray, sides: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, for rows of length 1 on the sides 1 and -1.

    Both sides weigh the same, whatever their numbers of rows.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum())).astype(rows.dtype)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for k in range(steps):  # accelerated gradient descent; 4 bounds the curvature
        short = np.maximum(0, 1 - sides * (rows @ ahead))
        new = ahead - (penalty * ahead - 2 * (share * sides * short) @ rows) / (4 + penalty)
        weights, ahead = new, new + np.float32(k / (k + 3)) * (new - weights)
    return weights[:-1], float(weights[-1])


class LanguageModel:
    """Pairwise linear machines for the families and for the languages of each family."""

    def __init__(self, families: dict[str, list[str]], machines: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.families, self.machines = families, machines

    def choose(self, classes: list[str], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winner of all pairwise votes (ties: the larger summed margin) and its mean confidence."""
        votes, sure = np.zeros((len(rows), len(classes))), np.zeros((len(rows), len(classes)))
        for a, b in combinations(range(len(classes)), 2):
            weights, bias = self.machines[classes[a], classes[b]]
            p = 1 / (1 + np.exp(-np.clip(2 * (rows @ weights + bias), -30, 30)))
            votes[:, a] += (p > 0.5) + p / 1000
            votes[:, b] += (p <= 0.5) + (1 - p) / 1000
            sure[:, a] += p
            sure[:, b] += 1 - p
        best = votes.argmax(axis=1)
        return best, sure[np.arange(len(rows)), best] / max(1, len(classes) - 1) if len(classes) > 1 else np.ones(len(rows))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = sorted(self.families)
        family, score = self.choose(names, rows)
        out = np.full(len(rows), UNKNOWN, object)
        for k, name in enumerate(names):
            mine = np.flatnonzero(family == k)
            if len(mine):
                language, sure = self.choose(self.families[name], rows[mine])
                out[mine] = np.array(self.families[name], object)[language]
                score[mine] *= sure
        return out, score


def train(labelled: DataFrame, families: dict[str, list[str]] | None = None, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from (text, lang) rows; those without a label or a letter are left out.

    At most about ``rows_per_language`` different texts of each language, chosen by a hash of the text, are used.
    Only their frequencies, some 8 KB a text, reach the driver, for one pair of classes at a time.
    """
    checkpoint_dir(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    # different texts, as copies share a hash and are drawn or left out together
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows_per_language / max(1, n))).otherwise(share)

    @F.pandas_udf("array<float>")
    def frequencies(texts: pd.Series) -> pd.Series:
        return texts.map(gram_frequencies)

    rows = (labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share * (1 << 40)).dropDuplicates(["lang", "text"])
            .select("lang", frequencies("text").alias("f")).where(F.exists("f", lambda x: x > 0)).checkpoint())
    family_of = {code: name for name, codes in (families or FAMILIES).items() for code in codes}
    found: dict[str, list[str]] = {}
    for r in rows.select("lang").distinct().orderBy("lang").collect():
        found.setdefault(family_of.get(r.lang, r.lang), []).append(r.lang)
    machines = {}
    pairs = [(a, b, found[a], found[b]) for a, b in combinations(sorted(found), 2)]
    pairs += [(a, b, [a], [b]) for codes in found.values() for a, b in combinations(codes, 2)]
    for a, b, ones, zeros in pairs:
        two = rows.where(F.col("lang").isin(ones + zeros)).select(F.col("lang").isin(ones).alias("one"), "f").orderBy(F.xxhash64("f")).toPandas()
        machines[a, b] = fit_machine(np.stack(two.f), np.where(two.one, 1, -1).astype(np.float32))
    return LanguageModel(found, machines)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score from 0 to 1) for every whole text.

    ``docs`` has doc_id and text.  A null text, one without a letter, and any text where nothing
    was learned get ``und`` with score 0.
    """
    def predict(batches):
        for batch in slices(batches):
            rows = np.stack([gram_frequencies(t or "") for t in batch.column("text").to_pylist()])
            known = rows.any(axis=1) & bool(model.families)
            lang, score = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
            if known.any():
                lang[known], score[known] = model.predict(rows[known])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
