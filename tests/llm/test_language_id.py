"""Language models: probabilities, accuracy on texts held out, and rejection."""

from __future__ import annotations

import numpy as np

from courierlake.llm.language_id import ORDER, fit, normalise, predict
from courierlake.llm.queries import document_languages


def test_probabilities_of_all_characters_sum_to_one(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(150)
    model = fit(docs.select("text", "lang"))
    characters = np.append(np.unique(model.grams[0][0]), np.uint64(0x3042))  # and one that no text has
    for history in ("   ", " th", "zqx", "ion"):
        start = np.array([ord(c) for c in history], dtype=np.uint64)
        bits = np.stack([model._bits(np.append(start, c))[0] for c in characters])
        assert np.allclose(np.exp2(-bits).sum(0), 1, atol=1e-3)


def test_accuracy_on_documents_held_out(spark, folder):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out and truth[r.doc_id].lang and truth[r.doc_id].text]
    assert len(held) > 100 and np.mean([r.lang_pred == truth[r.doc_id].lang for r in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.lang_pred == "und" and r.score == 0 for r in rows if not truth[r.doc_id].text)


def test_other_languages_are_rejected(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    model = fit(labelled)
    known = predict(labelled, model)
    assert labelled.select(known.alias("p")).where("p.rejected").count() <= 2
    rows = model.predict(["Быстрая коричневая лиса прыгает через ленивую собаку у реки", "xqzw kjqx wvvz qqxj zzkw pxqv jjwq", None, "12 34", "the and of"])
    assert [r["rejected"] for r in rows] == [True, True, True, True, False]


def test_wrong_labels_do_not_lift_the_limit(spark, sf001):
    # Made-up sentences with a wrong label.
    wrong = [
        "Вчера вечером мы долго гуляли по старому городу", "Мой брат работает врачом в большой больнице", "Завтра обещают сильный дождь и холодный ветер",
        "Дети играют во дворе после школы", "Эта книга стоит слишком дорого для меня", "Поезд опоздал почти на два часа", "Кошка спит на тёплом подоконнике",
        "Учитель объяснил задачу ещё раз",
    ]
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    model = fit(labelled.unionByName(spark.createDataFrame([(t, "en") for t in wrong], "text string, lang string")))
    rows = model.predict(["Быстрая коричневая лиса прыгает через ленивую собаку у реки", "Γρήγορη καφέ αλεπού πηδάει πάνω από το σκυλί", "the cat and the dog"])
    assert [r["rejected"] for r in rows] == [True, True, False]
    assert labelled.select(predict(labelled, model).alias("p")).where("p.rejected").count() <= 2


def test_long_texts_are_scored_whole(spark, sf001):
    model = fit(spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang"))
    text = "the and of with this " * 60_000
    bits, sizes = model.cross_entropy([text, text[:21_000]])
    assert sizes[0] == len(normalise(text)) - ORDER + 1 and np.allclose(bits[0], bits[1], atol=0.01)


def test_odd_rows(odd_docs, no_docs):
    model = fit(odd_docs.select("text", "lang"))
    found = {r.doc_id: r.p for r in odd_docs.select("doc_id", predict(odd_docs, model).alias("p")).collect()}
    assert found[2].language == found[3].language == found[4].language == "und" and found[5].language == "en"
    none = fit(no_docs.select("text", "lang"))
    assert odd_docs.select(predict(odd_docs, none).alias("p")).where("p.language = 'und'").count() == 7
