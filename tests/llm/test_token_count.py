"""Token counts against whole-text encoding by the library."""
import os
import random

import pytest
from tokenizers import Tokenizer

from twinbook.llm.token_count import TokenCounter, count_tokens

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def texts():
    pick = random.Random(3)
    parts = ["the", " ", "\n", "thing's", "  ", "Élan", "é", "12345", "...", " ", "日本", "🙂", "a", "\x85",
             "<|endoftext|>", " ", "\x1c", "can't", " ́x", "ΣΑΣ", "​"]
    made = ["".join(pick.choices(parts, k=k)) for k in (0, 1, 3, 50, 400, 3000) for _ in range(12)]
    return made + ["x" * 4000, " " * 4000, "ab " * 3000, "é" * 700 + " " + "b" * 900]


@pytest.mark.parametrize("file,separate", [(WORDS, True), (WORDS, False), (BYTES, False)])
@pytest.mark.parametrize("chunk,overlap", [(1 << 15, 512), (300, 8), (50, 2)])
def test_counts_equal_the_library(file, separate, chunk, overlap):
    with open(file, encoding="utf-8") as f:
        source = f.read()
    library = Tokenizer.from_str(source)
    own = TokenCounter(source, separate, chunk, overlap)
    made = texts()
    expected = [len(library.encode(t, add_special_tokens=False)) for t in made]
    assert own.count(made) == expected


@pytest.mark.parametrize("text", ["中文没有空格" * 30_000, "x" * 170_000, "a,b." * 50_000, "one two, three " * 12_000])
def test_long_texts_take_linear_work(text, monkeypatch):
    """Also without white space, all chunks together are at most three times as long as the text."""
    with open(WORDS, encoding="utf-8") as f:
        own = TokenCounter(f.read(), True, chunk=4096)
    encoded, encode = [], own.encode
    monkeypatch.setattr(own, "encode", lambda text, start, end: encoded.append(end - start) or encode(text, start, end))
    assert own.count([text]) == [len(own.tokenizer.encode(text, add_special_tokens=False))]
    assert sum(encoded) <= 3 * len(text) 


def test_rows_without_text_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, None, 9), (None, "a b", 9), (1, None, 9)], "doc_id long, text string, n_tokens int")
    out = count_tokens(docs, WORDS, limit=1, separate_words=True, keep=("doc_id", "n_tokens")).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in out) == [(0, 0, False), (0, 0, False), (3, 2, True)]
    assert count_tokens(docs.limit(0), WORDS).count() == 0
