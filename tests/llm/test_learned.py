"""Toxicity and importance models on made-up texts, judged on texts that they did not learn from."""

import random

from poolmart.llm import importance
from poolmart.llm.importance import resample
from poolmart.llm.toxicity import score_documents, train


def _sentence(pick, n=8):
    return " ".join(f"w{pick.randrange(400)}" for _ in range(n))


def test_toxic_sentences_are_found(spark, texts):
    pick = random.Random(7)
    rows, labels = [], []
    for k in range(600):
        sentences = [_sentence(pick) for _ in range(5)]
        if k % 4 == 0:
            sentences[k % 5] += " " + pick.choice(["grobness", "grobling", "vexor"])
        rows.append(". ".join(sentences))
        labels.append((k, int(k % 4 == 0)))
    rows += [None, "", "Grobness!"]
    docs = texts(rows)
    model = train(docs, spark.createDataFrame(labels[:400] + [(1000, None)], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in score_documents(docs, model).collect()}
    assert all((found[k].score >= 0.3) == bool(toxic) for k, toxic in labels[400:])
    place, = found[404].sentences
    assert any(w in rows[404][place.start : place.start + place.length] for w in ("grob", "vexor"))
    assert found[600].score == found[601].score == 0 and found[602].score > 0.3
    assert all(r.score < 0.01 for r in score_documents(docs, train(docs, spark.createDataFrame([], "doc_id long, toxic int"))).collect())


def test_importance_prefers_the_target_kind(spark, texts, monkeypatch):
    pick = random.Random(8)
    rows = [_sentence(pick, 60) if k % 3 else " ".join(f"junk{pick.randrange(400)}!!" for _ in range(60)) for k in range(900)] + [None, ""]
    docs = texts(rows)
    targets = spark.createDataFrame([(k,) for k in range(450) if k % 3], "doc_id long")
    drawn = {r.doc_id for r in resample(docs, targets).where("drawn").collect()}
    unseen = range(450, 900)
    assert sum(k in drawn for k in unseen if k % 3) >= 290 and sum(k in drawn for k in unseen if k % 3 == 0) <= 5
    monkeypatch.setattr(importance, "MOST_TARGETS", 40)  # limits what is fitted, not what the threshold is measured on
    few = {r.doc_id for r in resample(docs, targets).where("drawn").collect()}
    assert sum(k in few for k in range(450) if k % 3) >= 297 and sum(k in few for k in unseen if k % 3 == 0) <= 5
    monkeypatch.undo()
    assert resample(docs, targets, k=100).where("drawn").count() == 100
    assert resample(docs, targets.limit(0)).where("drawn").count() == len(rows)
    assert resample(docs.limit(0), targets).count() == 0
