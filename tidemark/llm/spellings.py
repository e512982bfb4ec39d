"""Spelling variants of a corpus vocabulary, found with search schemes over suffix ranks.

Two words one letter apart agree in a whole half: the one before the difference or the one after it.
Each word is therefore searched twice.  One search matches its first half exactly and then reads
on to the right with one error allowed; the other matches the second half and reads to the left.  Both
run on an index of suffix ranks over the words joined by delimiters, one index for each
direction.  A search narrows an interval of ranks symbol by symbol, so its cost does not depend on how many
words share the half that it started with.

Spark deals the vocabulary by word halves, so that each task indexes a part of it and is only asked
for words that can have neighbours there.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import counted
from tidemark.llm.words import slices
from tidemark.session import checkpoint_dir

ROWS_PER_TASK = 100_000  # words and searches of one task, some 100 MB
SEARCHES_AT_ONCE = 8192
WORDS_REMEMBERED = 500_000
_RUN = re.compile(rb"[a-z\xc0-\xff]+")


class SuffixRanks:
    """Index of a delimited vocabulary that is read symbol by symbol from the words' beginnings.

    ``flat`` holds the words as symbols from 1, each followed by the delimiter 0.
    """

    def __init__(self, flat: np.ndarray, symbols: int):
        text = np.append(flat[::-1], 0)  # reading on to the right is a backward search in the reversed text
        n = len(text)
        rank, step = text.astype(np.int64), 1
        while True:  # sort suffixes by twice as many symbols each time
            after = np.zeros(n, np.int64)
            after[:n - step] = rank[step:] + 1
            key = rank * (n + symbols + 2) + after
            suffixes = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[suffixes] = np.cumsum(np.append(0, np.diff(key[suffixes]) > 0))
            if rank[suffixes[-1]] == n - 1 or step >= n:
                break
            step *= 2
        self.size, self.symbols = n, symbols
        self.places = np.sort(text[suffixes - 1].astype(np.int64) * n + np.arange(n))
        ends = np.flatnonzero(flat == 0)
        self.everything = (0, len(ends) + 1)
        self.word = np.searchsorted(ends, len(flat) - 1 - suffixes[:len(ends) + 1])  # by rank of the delimiter before it

    def read(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more symbol; empty ones have equal ends."""
        return np.searchsorted(self.places, symbol * self.size + low), np.searchsorted(self.places, symbol * self.size + high)

    def one_error(self, flat: np.ndarray, begins: np.ndarray, exact: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (search, word) that agree in the first ``exact`` symbols and differ by one edit after them.

        Searches lie in ``flat`` from ``begins`` up to their next 0; symbols above the index's own match nothing.
        ``longer`` is what the edit adds to a search's length: 1, 0 (a replaced symbol) or -1.
        """
        who, at = np.arange(len(begins)), begins.copy()
        low, high = np.full(len(who), self.everything[0]), np.full(len(who), self.everything[1])
        while (more := np.flatnonzero((at < begins[who] + exact[who]) & (low < high))).size:
            low[more], high[more] = self.read(low[more], high[more], flat[at[more]].astype(np.int64))
            at[more] += 1
        right = [x[low < high] for x in (who, at, low, high)]
        wrong, found = [x[:0] for x in right], []
        every, steps = np.arange(1, self.symbols + 1), 0
        while len(right[0]) or len(wrong[0]):
            steps += 1
            if steps % 16 == 0:  # in runs of one letter, errors at different places lead to the same state
                wrong = list(np.unique(np.column_stack(wrong), axis=0).T)
            # after the error, read the rest as it is; a read delimiter ends a whole word
            who, at, low, high = wrong
            last = flat[at] == 0
            low, high = self.read(low, high, flat[at].astype(np.int64))
            done, going = last & (low < high), ~last & (low < high)
            found.append((who[done], self.word[low[done]]))
            wrong = [[who[going], at[going] + 1, low[going], high[going]]]
            # the error: one symbol left out, or any other one read
            order = np.argsort(right[2])  # ascending keys are found much faster
            who, at, low, high = (x[order] for x in right)
            inside, change = flat[at] > 0, longer[who]
            out = inside & (change < 0)
            wrong.append([who[out], at[out] + 1, low[out], high[out]])
            new = np.flatnonzero((change > 0) | inside & (change == 0))
            a, b = self.read(np.tile(low[new], len(every)), np.tile(high[new], len(every)), np.repeat(every, len(new)))
            some = np.flatnonzero(a < b)
            symbol, which = np.divmod(some, max(1, len(new)))
            which = new[which]
            fits = (change[which] > 0) | (flat[at[which]] != symbol + 1)
            some, which = some[fits], which[fits]
            wrong.append([who[which], at[which] + (change[which] == 0), a[some], b[some]])
            wrong = [np.concatenate(x) for x in zip(*wrong)]
            low, high = self.read(low, high, flat[at].astype(np.int64))
            going = inside & (low < high)
            right = [who[going], at[going] + 1, low[going], high[going]]
        pairs = np.unique(np.column_stack([np.concatenate(x) for x in zip(*found)]), axis=0) if found else np.zeros((0, 2), np.int64)
        return pairs[:, 0], pairs[:, 1]


def _flat(words: list[str]) -> np.ndarray:
    """Code points of the words, each word followed by a 0."""
    return np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)


def one_letter_apart(words: list[str], searches: list[str], longer: np.ndarray, from_end: bool) -> list[tuple[int, int]]:
    """Pairs (search, word), as places in the lists, of words that differ by one edit in the second half of the search, or in the first.

    ``longer`` says for each search how many letters more its words have: 1, 0 or -1.  ``from_end`` matches the second
    half exactly; pairs that also agree in the whole first half are then left to the other direction.
    """
    turned = (lambda w: w[::-1]) if from_end else (lambda w: w)
    letters, flat = np.unique(np.append(_flat([turned(w) for w in words]), 0), return_inverse=True)
    index, pairs = SuffixRanks(flat[:-1], len(letters) - 1), []
    for start in range(0, len(searches), SEARCHES_AT_ONCE):
        part = searches[start:start + SEARCHES_AT_ONCE]
        codes = _flat([turned(w) for w in part])
        place = np.minimum(np.searchsorted(letters, codes), len(letters) - 1)
        symbols = np.where(letters[place] == codes, place, len(letters))
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        begins = np.cumsum(sizes + 1) - sizes - 1
        search, word = index.one_error(symbols, begins, (sizes + 1) // 2 if from_end else sizes // 2, longer[start:start + SEARCHES_AT_ONCE])
        pairs += [(start + s, w) for s, w in zip(search.tolist(), word.tolist())
                  if not from_end or not words[w].startswith(part[s][:len(part[s]) // 2])]
    return pairs


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of words that differ by one inserted, deleted or replaced code point.

    ``words`` has distinct words of two or more code points and their counts n.
    """
    half = lambda size: F.floor((size - 1) / 2).cast("int")
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(*[
        F.struct(F.lit(end).alias("from_end"), F.lit(step).alias("longer"), F.xxhash64(
            F.lit(end), length + step, F.right("word", half(length + step)) if end else F.left("word", half(length + step))).alias("place"))
        for end in (False, True) for step in (-1, 0, 1)])).alias("r")).select("word", "n", "r.*")

    def search(batches):
        table = pa.Table.from_batches(batches)
        for end in (False, True) if table.num_rows else ():
            mine = table.filter(pa.compute.equal(table.column("from_end"), end))
            members = mine.filter(pa.compute.equal(mine.column("longer"), 0))
            if not members.num_rows:
                continue
            searches = mine.column("word").to_pylist()
            pairs = one_letter_apart(members.column("word").to_pylist(), searches, mine.column("longer").to_numpy(), end)
            found = pa.array([w for _, w in pairs], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([searches[s] for s, _ in pairs], pa.string()), members.column("word").combine_chunks().take(found),
                                              members.column("n").combine_chunks().take(found)], ["word", "near", "near_n"])

    tasks = max(words.sparkSession.sparkContext.defaultParallelism, 6 * words.count() // ROWS_PER_TASK + 1)
    return rows.repartition(tasks, "place").drop("place").mapInArrow(search, "word string, near string, near_n long")


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): occurrences of every word of the texts.

    Words are maximal runs of the letters A-Z, a-z and the code points U+00C0 to U+00FF; only A-Z are made lower-case.
    """
    def count(batches):
        seen: Counter = Counter()

        def flush():
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen], pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                # bytes.lower changes A-Z only; anything outside Latin-1 becomes "?" and parts words
                seen.update(_RUN.findall((text or "").encode("latin-1", "replace").lower()))
            if len(seen) > WORDS_REMEMBERED:
                yield flush()
                seen.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Group the words of ``docs`` (a column text) with the more frequent spelling that each is a variant of.

    Words are those of ``word_counts`` with at least ``least_length`` (two or more) code points and
    ``least_count`` occurrences.  A word's form is the most frequent word one letter apart (ties: the smallest in
    code-point order), if that one occurs at least ``ratio`` (above 1) times as often.  Its root is where the forms lead in the end.

    Returns (word, form, root, n, n_near, form_n), one row per word; n_near counts all words one letter apart.  Without a form,
    form and form_n are null and root is the word itself.  Null and empty texts have no words; repeated rows count again.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs).where((F.length("word") >= max(2, least_length)) & (F.col("n") >= least_count)).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")).checkpoint()
    # counts grow by ``ratio`` with every form, so the ways are short; each round doubles what is followed
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = roots.checkpoint()
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(counted(onward), "root", "left_semi").isEmpty():
            break
        roots = roots.join(counted(onward), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(counted(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
