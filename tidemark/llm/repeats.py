"""Removal of passages that occur more than once in a corpus, by recompression.

A text is a row of symbols, at first its words.  Each round replaces runs of one symbol by
a name for the run, and then neighbouring pairs by a name for the pair, wherever the first belongs to
one half of the alphabet and the second to the other.  Names are hashes of what they
stand for, so equal passages get equal names in their interior, in whichever document and task
they are.  A name that is found only once in the corpus therefore proves that no window around
it is repeated.  Counting those names leaves few windows to be compared word by word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import join_hashes, mix, slices, window_hashes, word_hashes

ROUNDS = 3
MIN_WIDTH = 3  # words that a name must stand for to be counted


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``window`` words whose sequence also starts elsewhere.

    ``docs`` has doc_id (unique) and text.  "Elsewhere" includes other places of the same text;
    all windows are judged on the input.  Returns (doc_id, n_words, n_removed, kept_text), the
    kept words joined by single spaces.  Null, empty and wordless texts have no words and an
    empty kept text.  Rows with a null doc_id are left out.  Sequences are compared by 64-bit hashes.
    """
    return _mapped(docs, window, "kept_text string", lambda kept: kept.decode("utf-8", "replace"))


def repeat_digests(docs: DataFrame, window: int = 35) -> DataFrame:
    """As ``remove_repeats``, with the SHA-256 of the kept text instead of the text."""
    return _mapped(docs, window, "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest())


def _mapped(docs: DataFrame, window: int, column: str, result) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    single = (docs.mapInArrow(lambda batches: _names(batches, window), "name long, doc_id long, n long")
              .groupBy("name").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
              .groupBy("doc_id").agg(F.collect_list("name").alias("single")))
    marked = docs.repartition("doc_id").join(single, "doc_id", "left")
    unmatched = (marked.mapInArrow(lambda batches: _windows(batches, window), "window long, doc_id long, start int")
                 .groupBy("window").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start"))
                 .where("n = 1").groupBy("doc_id").agg(F.collect_list("start").alias("unmatched")))
    return marked.join(unmatched, "doc_id", "left").mapInArrow(
        lambda batches: _kept(batches, window, column.split()[0], result), f"doc_id long, n_words long, n_removed long, {column}")


def recompress(symbols: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Names after some rounds, with the words that each stands for and those that it depends on.

    Returns (name, width, low, high): a name is the same in every text that has the same words
    from low up to high around it.  At a text's ends that range reaches outside the text.
    """
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(symbols))
    low, high = start, start + 1
    first, last = bounds[:-1][text] - 1, bounds[1:][text] + 1
    width = np.ones(len(symbols), np.int64)
    for level in range(rounds):
        for runs in (True, False):
            if len(symbols) < 2:
                break
            same_text = text[1:] == text[:-1]
            if runs:
                merge = same_text & (symbols[1:] == symbols[:-1])
            else:
                right = (mix(symbols ^ np.uint64(level + 1)) & np.uint64(1)).astype(bool)
                merge = same_text & ~right[:-1] & right[1:]
            begins = np.flatnonzero(np.concatenate([[True], ~merge]))
            ends = np.append(begins[1:], len(symbols)) - 1
            # whether a symbol merges can depend on its neighbours, so their range counts too
            before = np.where(np.concatenate([[False], same_text])[begins], low[begins - 1], first[begins])
            after = np.where(np.concatenate([same_text, [False]])[ends], high[np.minimum(ends + 1, len(symbols) - 1)], last[ends])
            if not runs:
                before = np.where(right[begins], before, low[begins])
                after = np.where(right[ends], high[ends], after)
            count = ends - begins + 1
            names, many = symbols[begins], count > 1
            names[many] = join_hashes(names[many], count[many].astype(np.uint64) if runs else symbols[ends[many]])
            symbols, low, high = names, before, after
            width = np.add.reduceat(width, begins)
            text, first, last = text[begins], first[begins], last[begins]
    return symbols, width, low, high


def _counted(batch: pa.RecordBatch, window: int):
    """Word hashes of a batch and the names that can rule out a window."""
    hashes, bounds = word_hashes(batch.column("text"))
    names, width, low, high = recompress(hashes, bounds)
    useful = (width >= MIN_WIDTH) & (high - low <= window)
    return hashes, bounds, names[useful], low[useful], high[useful]


def _names(batches, window: int):
    for batch in slices(batches):
        _, bounds, names, low, high = _counted(batch, window)
        text = np.searchsorted(bounds, low, "right") - 1
        inside = (low >= bounds[text]) & (high <= bounds[np.minimum(text + 1, len(bounds) - 1)])
        names, place, n = np.unique(names[inside], return_index=True, return_counts=True)
        ids = batch.column("doc_id").to_numpy()[text[inside][place]]
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(ids), pa.array(n)], ["name", "doc_id", "n"])


def _candidates(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows that no single name rules out, where each text's words begin, and the word hashes."""
    hashes, bounds, names, low, high = _counted(batch, window)
    open_ = np.zeros(len(hashes) + 1, np.int64)
    single = batch.column("single")
    listed = single.flatten().to_numpy().view(np.uint64)
    sizes = np.diff(bounds)
    if len(listed) and len(names):
        # a name is single in the whole corpus, so its text need not be compared
        hit = np.isin(names, listed)
        np.add.at(open_, np.maximum(high[hit] - window, 0), 1)
        np.add.at(open_, low[hit] + 1, -1)
    free = np.cumsum(open_)[:-1] == 0
    room = np.arange(len(hashes)) + window <= np.repeat(bounds[1:], sizes)
    return np.flatnonzero(free & room), bounds, hashes


def _windows(batches, window: int):
    for batch in slices(batches):
        starts, bounds, hashes = _candidates(batch, window)
        if len(starts):
            text = np.searchsorted(bounds, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(hashes, window)[starts].view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[text]),
                 pa.array((starts - bounds[text]).astype(np.int32))], ["window", "doc_id", "start"])


def _kept(batches, window: int, column: str, result):
    for batch in slices(batches):
        starts, bounds, hashes = _candidates(batch, window)
        found = np.zeros(len(hashes) + 1, np.int64)
        found[starts] = 1
        unmatched = batch.column("unmatched")
        lone = unmatched.flatten().to_numpy()
        if len(lone):
            found[lone + np.repeat(bounds[:-1], unmatched.value_lengths().fill_null(0).to_numpy())] = 0
        begun = np.cumsum(found[:-1])
        begun[window:] -= begun[:-window].copy()
        removed = begun > 0
        out, counts = [], []
        for text, a, b in zip(batch.column("text"), bounds[:-1], bounds[1:]):
            gone = removed[a:b]
            counts.append(int(gone.sum()))
            words = (text.as_py() or "").encode().split()
            out.append(result(b" ".join(words if not counts[-1] else [w for w, g in zip(words, gone) if not g])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(counts, pa.int64()),
                                          pa.array(out, pa.string())], ["doc_id", "n_words", "n_removed", column])
