"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from tidemark.llm.token_counts import default_model, token_counts


def made_up_texts() -> list[str | None]:
    """Invented texts, odd ones included."""
    r = random.Random(3)
    out = [None, "", " ", "  ", "a", "\n", " a  b   c ", "<s>x</s><unk>", "aaaaaaaaaaaaaaaaaaaaaaaab" * 9, "你好 𝔘 é́", "▁a ▁▁", "\0x",
           "x" * 5000, "the " * 3000, "-" * 777 + "=" * 333, "ab" * 2000]
    out += [" " * n + "the" + " " * (n + 3) for n in range(1, 60)]
    for _ in range(400):
        letters = r.choice(["ab", "theinrsoa ", "aeioubcdfgst  \n.,", "éßñüöçabc 的中 ", "0123456789.- ", "  \t"])
        out.append("".join(r.choice(letters) for _ in range(r.randrange(1, 300))))
    return out


def test_equals_library(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = SentencePieceProcessor(model_file=default_model())
    got = {r.doc_id: r for r in token_counts(rows, default_model(), limit=100).collect()}
    want = [len(library.encode(t or "")) for t in texts]
    assert [(i, texts[i], w, got[i].n_tokens) for i, w in enumerate(want) if got[i].n_tokens != w] == []
    assert all(got[i].n_bytes == len((t or "").encode()) and got[i].over_limit == (want[i] > 100) for i, t in enumerate(texts))


def test_whole_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    library = SentencePieceProcessor(model_file=default_model())
    want = {r.doc_id: len(library.encode(r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, default_model()).collect()} == want
