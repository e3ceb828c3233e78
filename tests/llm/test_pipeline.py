"""The whole corpus pipeline on made-up documents, each of which one stage has to treat."""
import random

import corpus_pipeline

ENGLISH = "the ship sailed with salt wool and corn over a calm sea when wind turned north before autumn came".split()
GERMAN = "das schiff fuhr mit salz wolle und korn über ein ruhiges meer als der wind nach norden drehte".split()
NOTICE = "All rights reserved by the harbour office"


def test_every_stage_takes_effect(spark, tmp_path):
    pick = random.Random(1)
    def text(words, count=60):
        return " ".join(pick.choices(words, k=count))
    rows = [(i, text(GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(80)]
    passage = " ".join(f"item{i} the" for i in range(10))
    rows += [(100, rows[4][1], "en"), (101, None, None), (102, "12 34 !", None),
             (103, text(ENGLISH, 40) + " " + passage, "en")]
    rows += [(110 + i, text(ENGLISH) + "\n" + NOTICE, "en") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'web' AS source", "CAST(length(text) AS INT) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {*range(80), 110, 111, 112}             # a copy, two texts without words and a benchmark go
    texts = {i: t for i, t, _ in rows}
    assert all(out[i].decoded == texts[i] for i in range(80))
    assert [NOTICE in out[i].decoded for i in (110, 111, 112)] == [False, False, True]
    assert all(r.n_tokens == len(r.ids) // 4 > 2 for r in out.values())
