"""The co-trained classifier on made-up documents, and held-out accuracy on labelled ones."""

from pyspark.sql import functions as F

from stratus.llm import cotraining


def _docs(spark, n):
    rows = []
    for k in range(n):
        bad = k % 4 == 0
        text = " ".join(f"{'buy win' if bad else 'word'}{(k * 7 + j) % 50}" for j in range(40)) + ("!!!" * 20 if bad else ".")
        rows.append((k, text, "spam" if bad else f"s{k % 3}", "en", 0, 1 if bad else 0))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score int, bad int")


def test_few_labels_suffice(spark):
    docs = _docs(spark, 600)
    labels = docs.where("doc_id < 60").select("doc_id", (1 - F.col("bad")).alias("quality"))
    rows = cotraining.quality_scores(docs, labels).join(docs.select("doc_id", "bad"), "doc_id").collect()
    assert len(rows) == 600
    assert sum(r.kept == (r.bad == 0) for r in rows) >= 590
    kept = cotraining.passing(docs, labels)
    assert kept.columns == docs.columns and abs(kept.count() - 450) <= 10


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(None, None, None, None), (1, "", "a", "b"), (1, "", "a", "b"), (2, "x" * 3_000_000, None, "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    rows = cotraining.quality_scores(docs, labels).collect()
    assert len(rows) == 4 and all(r.kept for r in rows)
    assert cotraining.quality_scores(docs.limit(0), labels).count() == 0
    many = _docs(spark, 80)
    marked = cotraining.quality_scores(docs.unionByName(many.select(docs.columns)), many.select("doc_id", F.col("bad").alias("quality")))
    assert marked.count() == 84 and marked.where("score IS NULL OR score <> score").count() == 0


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4)) == 0
    scored = cotraining.quality_scores(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    row = scored.agg(F.avg(F.col("kept").cast("int")).alias("all"), F.avg(F.when(F.col("quality") == 1, F.col("kept").cast("int"))).alias("good"), F.avg(F.when(F.col("quality") == 0, (~F.col("kept")).cast("int"))).alias("bad")).first()
    print(row)
    assert row.good > 0.97 and row.bad > 0.9
