"""Token counts of whole texts for a byte-pair vocabulary, without running a tokenizer.

Texts are cut into pre-tokens (a word with the spaces before it) that no token crosses, and each distinct
pre-token of a batch is counted once.  All of them lie in one ragged numpy array of
symbols; each round merges, in every pre-token at once, its best-ranked neighbouring pair,
until no pair is in the vocabulary.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices

SPACE = "▁"
REMEMBERED = 400_000  # pre-tokens whose counts a task keeps between batches


class PairVocabulary:
    """Merge ranks of a piece vocabulary with byte fallback, read from a sentencepiece model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): i for i in ids}
        scores = {i: model.get_score(i) for i in ids}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.first_id = model.get_piece_size()  # ids from here on stand for characters without a piece
        self.leading_spaces = all(SPACE not in p.lstrip(SPACE) for p in self.pieces)
        spaces = {len(p) for p in self.pieces if not p.strip(SPACE)}
        longest = max(spaces, default=1)
        self.space_run = longest if spaces >= set(range(1, longest + 1)) else 0

        found = [(self.pieces[p[:k]], self.pieces[p[k:]], order[scores[i]], i)
                 for p, i in self.pieces.items() for k in range(1, len(p)) if p[:k] in self.pieces and p[k:] in self.pieces]
        left, right, rank, merged = (np.array(c, np.int64) for c in zip(*found))
        keys = left << 32 | right
        by_key = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[by_key], rank[by_key], merged[by_key]
        # a merged piece that can join at once into a better-ranked one must be followed up before its twins are merged
        best = np.full(self.first_id, np.iinfo(np.int64).max)
        np.minimum.at(best, left, rank)
        np.minimum.at(best, right, rank)
        self.together = best[self.merged] > self.ranks
        times = Counter(scores.values())
        alone = np.zeros(len(order), bool)
        alone[[order[s] for s, n in times.items() if n == 1]] = True
        self.together &= alone[self.ranks]

    def split(self, text: str) -> list[str]:
        """Pre-tokens of a text."""
        text = SPACE + text.replace(" ", SPACE) if text else text
        if not self.leading_spaces:
            return [text] if text else []
        return self._pattern.findall(text)

    @property
    def _pattern(self) -> re.Pattern:
        # a long run of spaces is merged from its left end, so its full-length parts stand alone
        run = f"{SPACE}{{{self.space_run}}}(?={SPACE})|" if self.space_run > 1 else ""
        return re.compile(f"{run}{SPACE}*[^{SPACE}]+|{SPACE}+" if not run else
                          f"{run}{SPACE}{{0,{self.space_run}}}[^{SPACE}]+|{SPACE}+")

    def count(self, parts: list[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        code = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        chars, place = np.unique(code, return_inverse=True)
        ids = np.array([self.pieces.get(chr(c), self.first_id) for c in chars], np.int64)
        cost = np.where(ids < self.first_id, 1, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))
        part, symbol = np.repeat(np.arange(len(parts)), sizes), ids[place]
        total = np.zeros(len(parts), np.int64)
        known = symbol < self.first_id
        np.add.at(total, part[~known], cost[place][~known])
        pair = self._pairs(symbol, part)
        while len(symbol):
            rank = np.where(pair >= 0, self.ranks[pair], np.iinfo(np.int64).max)
            begins = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            best = np.minimum.reduceat(rank, begins)
            lengths = np.diff(begins, append=len(symbol))
            done = np.repeat(best == np.iinfo(np.int64).max, lengths)
            np.add.at(total, part[done & (symbol < self.first_id)], 1)
            if done.all():
                break
            hit = (rank == np.repeat(best, lengths)) & ~done
            at = np.flatnonzero(hit)
            leading = np.concatenate([[True], part[at[1:]] != part[at[:-1]]])
            # of equal pairs that overlap, every second one is free, counted from the left
            new_chain = leading | np.concatenate([[True], at[1:] != at[:-1] + 1])
            step = np.arange(len(at)) - np.maximum.accumulate(np.where(new_chain, np.arange(len(at)), 0))
            at = at[leading | (self.together[pair[at]] & (step % 2 == 0))]
            symbol = symbol.copy()
            symbol[at] = self.merged[pair[at]]
            keep = ~done
            keep[at + 1] = False
            stale = np.zeros(len(symbol), bool)
            stale[at] = True
            stale[np.maximum(at - 1, 0)] = True
            # the symbol before a dropped one is the merged one itself
            symbol, part, pair, stale = symbol[keep], part[keep], pair[keep], stale[keep]
            if len(symbol):
                before = np.flatnonzero(stale)
                before = np.unique(np.concatenate([before, np.maximum(before - 1, 0)]))
                pair[before] = self._pairs_at(symbol, part, before)
        return total

    def _pairs(self, symbol: np.ndarray, part: np.ndarray) -> np.ndarray:
        return self._pairs_at(symbol, part, np.arange(len(symbol)))

    def _pairs_at(self, symbol: np.ndarray, part: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Index of the pair that begins at each place, or -1."""
        after = np.minimum(at + 1, len(symbol) - 1)
        keys = symbol[at] << 32 | symbol[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[found] == keys) & (part[at] == part[after]) & (after > at), found, -1)


@lru_cache(maxsize=2)
def _vocabulary(model_file: str) -> PairVocabulary:
    return PairVocabulary(model_file)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text for a sentencepiece byte-pair model, without begin or end tokens.

    ``docs`` has doc_id and text.  ``model_file`` must be readable on every executor.  Returns
    (doc_id, n_bytes, n_tokens, over_limit), one row per input row; a null text counts as
    empty and has no tokens.
    """
    def count(batches):
        vocabulary, known = _vocabulary(model_file), {}
        for batch in slices(batches):
            texts = [vocabulary.split(t or "") for t in batch.column("text").to_pylist()]
            new = [p for p in set().union(*texts) if p not in known]
            if len(known) + len(new) > REMEMBERED:
                known = {}
                new = list(set().union(*texts))
            if new:
                known.update(zip(new, vocabulary.count(new).tolist()))
            n_tokens = [sum(map(known.__getitem__, parts)) for parts in texts]
            n_bytes = pa.compute.binary_length(batch.column("text")).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(n_tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
