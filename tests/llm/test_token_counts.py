"""Token counts against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kiln.llm import token_counts
from kiln.sources.tables import read_table

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def library_counts(file, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        return [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]
    return [len(x) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def made_up_texts():
    """Texts with every mix of white space, special strings, contractions and other scripts."""
    rng = random.Random(11)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "a", "it's", "'ll", "don't", "<|endoftext|>", "héé", "日本語", "हिन्दी", "123", "?!", "🙂", "zzxqj"]
    return ["", " ", "   ", " a", "a ", "\n a"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(1500)]


@pytest.mark.parametrize("file", FILES)
def test_counts_match_the_library(file, monkeypatch):
    texts = made_up_texts()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), "rb") as f:
        content = f.read()
    for words in (500_000, 50):
        monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", words)
        token_counts.token_counter.cache_clear()
        count = token_counts.token_counter(os.path.splitext(file)[1], content)
        assert [n for k in range(0, len(texts), 100) for n in count(texts[k : k + 100])] == library_counts(file, texts)


def test_only_new_texts_are_encoded_and_kept(spark, tmp_path):
    tokenizer, cache = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), str(tmp_path / "cache")
    rows = [(1, "one two", 5), (1, "one two", 6), (2, "one two", 7), (None, None, 8), (None, "dreißig", 9), (3, "", 1), (1, "other", 1)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_tokens INT")
    texts = [r[1] or "" for r in rows]
    expected = sorted(((r[0], len(t.encode()), n) for r, t, n in zip(rows, texts, library_counts(FILES[0], texts), strict=True)), key=str)
    cached = lambda: sorted(tuple(r) for r in spark.read.parquet(cache).select("digest", "n_tokens").collect())
    counted = lambda d, file=tokenizer: sorted((tuple(r) for r in token_counts.with_token_counts(d, file, cache).collect()), key=str)

    assert counted(documents.where("doc_id = 2")) == [(2, 7, 2)]
    assert len(cached()) == 1
    assert counted(documents) == expected
    first = cached()
    assert len(first) == len(set(texts))
    assert counted(documents) == expected
    assert cached() == first
    assert counted(documents.limit(0)) == []
    # Another tokenizer has counts of its own.
    counted(documents, os.path.join(os.environ["TOKENIZER_DIR"], FILES[2]))
    assert len(cached()) == 2 * len(first)
    assert counted(documents) == expected


def test_documents_table(spark, tables):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, tables, "documents").collect()}
    expected = dict(zip(texts, library_counts(FILES[0], list(texts.values())), strict=True))
    got = token_counts.document_token_counts(spark, tables).collect()
    assert {r.doc_id: r.n_tokens for r in got} == expected
    assert all(r.over_limit == (r.n_tokens > 1024) and r.n_bytes == len(texts[r.doc_id].encode()) for r in got)
