"""The corpus pipeline from documents to tokens, on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(400)]
    clean = " ".join(words[:80])
    item = " ".join(words[200:230])
    rows = [(1, clean, "en"), (2, clean + " end", "en"), (3, "12 %%", "en"), (4, None, "fr"),
            (5, " ".join(words[100:140]) + " " + item, "fr"),
            # A credential made up for the test.
            (6, " ".join(words[300:380]) + " password: hunter22", "fr")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 6}
    assert found[1].n_tokens == len(found[1].ids) > 0
    assert "hunter" not in found[6].decoded.replace("</w>", "").replace(" ", "")


def test_clean_documents_without_language_or_id_stay(spark, tmp_path):
    """No document says its language, some have no id, and one row stands twice."""
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 6))) for _ in range(40)) for _ in range(12)]
    rows = [(i if i > 2 else None, t, None, "s", len(t), "x") for i, t in enumerate(texts)]
    rows += [(50, texts[5], None, "s", 1, "x"), (60, None, None, "s", 0, "x"), (61, " 12 ", None, None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string")
    stayed = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert stayed.columns == docs.columns and stayed.count() == 13
    single = corpus_pipeline.keep_one_of_copies(spark, stayed, str(tmp_path))
    assert single.columns == docs.columns
    assert sorted(r.text for r in single.collect()) == sorted(texts)
    assert corpus_pipeline.keep_one_of_copies(spark, docs.limit(0), str(tmp_path)).count() == 0
