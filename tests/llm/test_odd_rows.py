"""Every operator on nulls, empty and very long texts, repeated rows, empty tables and clashing names."""
import pytest
from pyspark.sql import functions as F

from twinbook.llm import (decontaminate, language, line_dedup, line_rules, link_trust, passage_dedup, pieces,
                          quality_votes, secrets, simhash, token_count)

# Made-up texts; the last columns have names that the operators use themselves.
LONG = "one two three four five six seven eight nine ten " * 4000
ROWS = [(1, "A b c. " * 30, "en"), (1, "A b c. " * 30, "en"), (2, None, "en"), (None, "", None), (3, LONG, None),
        (4, LONG, "de"), (None, None, None), (5, "\n\n", "de"), (6, "...\t", "en"), (7, "ß", "de")]
CLASH = ["node", "key", "score", "hits", "n_words", "kept", "id", "document", "extra", "m0", "k0"]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return table.withColumns({c: F.lit(c) for c in CLASH})


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("x", "seven eight nine"), (None, "A B C"), ("x", None), ("y", "")],
                                 "item_id string, text string")


def tokenizer(name):
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "quality": lambda d, b: quality_votes.score_quality(
        d, quality_votes.fit(d, d.select("doc_id", F.lit(1).alias("quality")))),
    "decontaminate": lambda d, b: decontaminate.cut_hits(decontaminate.scan(d, b)),
    "lines": lambda d, b: line_rules.clean_lines(d),
    "pieces": lambda d, b: pieces.encode_pieces(d, tokenizer("piece_bpe_32k.model")),
    "simhash": lambda d, b: simhash.near_duplicates(d),
    "language": lambda d, b: language.identify(d, language.fit(d)),
    "tokens": lambda d, b: token_count.count_tokens(d, tokenizer("word_bpe_49k.json"), separate_words=True),
    "secrets": lambda d, b: secrets.find_secrets(d, secrets.fit(secrets.labelled_strings(d))),
    "line dedup": lambda d, b: line_dedup.drop_shared_lines(d),
    "passages": lambda d, b: passage_dedup.drop_repeated_passages(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_every_row(docs, benchmark, name):
    out = OPERATORS[name](docs, benchmark).collect()
    assert sorted(str(r.doc_id) for r in out) == sorted(str(r[0]) for r in ROWS)
    assert OPERATORS[name](docs.limit(0), benchmark.limit(0)).collect() == []


FILTERS = {
    "language": language.with_known_language,
    "line dedup": line_dedup.without_shared_lines,
    "simhash": simhash.one_of_each,
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_the_columns(docs, name):
    out = FILTERS[name](docs)
    assert out.dtypes == docs.dtypes
    rows = out.collect()
    assert all(r[c] == c for r in rows for c in CLASH) and rows


def test_clean_documents_pass_decontamination_unchanged(docs, benchmark):
    out = decontaminate.without_contaminated(docs, benchmark)
    assert out.dtypes == docs.dtypes
    assert sorted(str(r.text) for r in out.collect()) == sorted(str(t) for _, t, _ in ROWS if t not in (LONG, ROWS[0][1]))


def test_pages_without_url_or_html(spark):
    rows = [(1, None, None), (1, None, None), (None, "no url", ""), (2, "http://", "<a href='//x'>"),
            (3, "HTTPS://A.Example.com/en/x?q#f", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("verdict", F.lit(3))
    out = link_trust.judge_pages(pages, link_trust.SITE_RULES)
    assert sorted((r.host, r.path, r.rule or "", r.verdict) for r in out.collect()) == [
        ("", "", "", "allow")] * 4 + [("a.example.com", "/en/x", "example.com/en/", "block")]
    assert link_trust.judge_pages(pages.limit(0), link_trust.SITE_RULES).collect() == []
