"""The stages one after another, on texts made up for this test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path):
    draw = random.Random(6)
    words = {"en": ["the", "water", "people", "night", "house", "laughing"], "de": ["über", "straße", "kinder", "nacht", "wasser", "und"]}
    text = lambda lang: " ".join(f"{draw.choice(words[lang])}{draw.choice(words[lang])}" for _ in range(30))
    rows = [(k, text(lang := draw.choice(["en", "de"])), lang, "ab"[k % 2], None) for k in range(60)]
    passage = "\n".join(text("en") for _ in range(4))
    rows += [(60, rows[0][1] + " end", "en", "a", None), (61, "12 34", "en", "a", None), (62, None, "en", None, None), (63, passage, "en", "b", None),
             (64, f"{text('en')}\n{passage}\n{text('en')}", "en", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = {r.doc_id: r for r in kept.collect()}
    assert left.keys() == {*range(60), 63, 64}
    assert passage not in left[64].text and left[64].n_chars == len(left[64].text)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and all(r.intact and r.n_tokens == len(r.token_ids) for r in tokens)
    assert {r.doc_id for r in tokens} <= left.keys()


def test_missing_languages_are_filled_in(spark, tmp_path):
    words = {"en": "the water and people of this house", "de": "das wasser und die menschen im haus"}
    rows = [(k, f"{words[lang]} {k}", lang) for k in range(40) for lang in words]
    docs = spark.createDataFrame([*rows, (90, words["en"], None), (91, words["de"], None), (92, "12", None)], "doc_id long, text string, lang string")
    found = {r.text: r.lang for r in corpus_pipeline.with_known_language(spark, docs, str(tmp_path)).collect()}
    assert found == {**{text: lang for _, text, lang in rows}, words["en"]: "en", words["de"]: "de"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.with_known_language(spark, unlabelled, str(tmp_path)).collect()
    assert len(left) == 82 and {r.lang for r in left} == {None}
