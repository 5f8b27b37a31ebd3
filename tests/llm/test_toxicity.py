import random

from made_up import prose
from pyspark.sql import functions as F

from tidewater.llm import toxicity


def _labelled(spark, n, seed=1):
    """Made-up texts; every fourth has a few words with an invented stem that stands for insults."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        words = prose(rng, rng.randint(30, 200)).split()
        if k % 4 == 0:
            for _ in range(2 + len(words) // 20):
                words[rng.randrange(len(words))] = "zzgrum" + rng.choice(["", "en", "ol", "ix", "a"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts_are_told_apart(spark):
    rows = _labelled(spark, 800)
    out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_model(rows, rows.where(~out).select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(rows.where(out), model)
    right = scored.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.95 * scored.count()


def test_scores_without_evidence(spark, odd_docs, no_docs):
    rows = _labelled(spark, 60)
    model = toxicity.fit_model(rows, rows.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(odd_docs, model)
    assert scored.count() == odd_docs.count() and scored.where("score between 0 and 1").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    nothing = toxicity.fit_model(rows, rows.where("false").select("doc_id", "toxic"))
    assert toxicity.score_toxicity(rows, nothing).where("score < 0.5").count() == 60


def test_repeated_and_very_long_texts_do_not_fill_the_sample(spark, monkeypatch):
    rows, seen = _labelled(spark, 200), []
    monkeypatch.setattr(toxicity.ToxicityModel, "fit", lambda texts, toxic, odds: seen.append(texts))
    again = spark.range(100_000).selectExpr("7L doc_id", "concat('text ', id) text")
    long = spark.range(1).selectExpr("500L doc_id", "repeat('x', 1000000) text")
    labels = rows.select("doc_id", "toxic").unionByName(long.selectExpr("doc_id", "1 toxic"))
    toxicity.fit_model(rows.drop("toxic").unionByName(again).unionByName(long), labels)
    assert len(seen[0]) == 200 and max(map(len, seen[0])) <= toxicity.SAMPLE_BYTES
