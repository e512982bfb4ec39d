"""Every corpus query over whole small tables: one row for each document or page, defined columns."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from tidemark.llm import queries

PER_ROW = {
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "near_equal_documents": ["doc_id", "n_shingles", "component_id"],
    "document_token_counts": ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    "page_texts": ["page_id", "url", "text", "n_chars"],
    "url_verdicts": ["page_id", "host", "path", "rule", "verdict"],
    "document_quality": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"],
    "documents_without_repeats": ["doc_id", "n_words", "n_removed", "kept_sha256"],
    "private_data_replaced": ["doc_id", "text", "n_replaced"],
    "document_secrets": ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", PER_ROW)
def test_a_row_for_each(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    result = getattr(queries, name)(spark, path)
    key = PER_ROW[name][0]
    table = spark.read.parquet(f"{path}/{'pages' if key == 'page_id' else 'documents'}.parquet")
    assert result.columns == PER_ROW[name]
    assert sorted(r[0] for r in result.select(key).collect()) == sorted(r[0] for r in table.select(key).collect())


def test_secrets_of_documents(spark, odd_dir):
    patterns = {"assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = queries.document_secrets(spark, odd_dir).collect()
    assert {r.doc_id for r in got} == set(texts) and any(r.n_hex for r in got)
    for r in got:
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, texts[r.doc_id]) if len(m[1]) >= least[kind]]
        counts = [sum(s[1] == k for s in spans) for k in range(3)]
        base = [s[2] for s in sorted(spans)]
        assert [r.n_assign, r.n_access, r.n_hex] == counts and r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("tagged:")] == base
