"""A language written without spaces is learned beside others; the texts are made up for the test."""

import random

from tillroll.llm import language


def test_unspaced_and_rare_languages_are_learned(spark):
    rng = random.Random(3)
    han = lambda: "".join(rng.choices("的一是在不了有和人这中大为上个国我以要他", k=rng.randrange(5, 90))) + "。"
    english = lambda: " ".join(rng.choices("the old river ran past seven quiet mills and a small town".split(), k=30))
    french = lambda: " ".join(rng.choices("la vieille rivière coule devant sept moulins et une petite ville".split(), k=30))
    docs = [(i, han(), "zh") for i in range(60)] + [(100 + i, english(), "en") for i in range(600)] + [(900 + i, french(), "fr") for i in range(12)]
    model = language.fit_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"), sample_docs=60)
    asked = spark.createDataFrame([(1, han()), (2, english()), (3, french()), (4, han() * 40), (5, None)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict_language(asked, model).collect()}
    assert got == {1: "zh", 2: "en", 3: "fr", 4: "zh", 5: "und"}
