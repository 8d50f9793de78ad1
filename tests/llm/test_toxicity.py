import os
import random

from pyspark.sql import functions as F

from quarry.llm.toxicity import distinct_words, document_severity, score_severity, train_severity, without_toxic


def made_up(spark):
    """Documents made up for the test; "grub" and its forms stand for abuse."""
    rnd = random.Random(8)
    plain = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 6))) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        words, foul = [rnd.choice(plain) for _ in range(rnd.randint(20, 80))], i % 5 == 0
        for _ in range((1, 4, 12)[i // 5 % 3] * foul):
            words.insert(rnd.randrange(len(words)), "grubb" + rnd.choice(["", "er", "ing", "y", "s", "ed", "ish"]))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(foul)))
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, severity STRING")
    return docs, spark.createDataFrame([*labels, (3, None), (None, 1)], "doc_id LONG, toxic INT")


def test_grades_follow_severity_on_held_out_documents(spark):
    docs, labels = made_up(spark)
    model = train_severity(docs, labels.filter("doc_id < 400"))
    out = score_severity(docs.filter("doc_id >= 400"), model, "found").collect()
    assert all(r.found.toxic == (r.doc_id % 5 == 0) and r.severity == "x" for r in out)
    mean = lambda k: sum(v := [r.found.expected for r in out if r.doc_id % 5 == 0 and r.doc_id // 5 % 3 == k]) / len(v)
    assert mean(0) < mean(1) < mean(2)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "ab " * 100_000), (4, "Grubbers!")], docs.schema[:2])
    assert {r.doc_id for r in without_toxic(odd, model).collect()} == {1, 2, 3}
    assert without_toxic(docs.limit(0), model).columns == docs.columns


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = made_up(spark)
    for few in (labels.limit(0), labels.filter("toxic = 0")):
        assert not score_severity(docs, train_severity(docs, few)).filter("severity.toxic").count()


def test_accuracy_on_labels_that_training_did_not_see(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    model = train_severity(docs, labels.filter("doc_id % 2 = 0"))
    found = score_severity(docs, model).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    both, said, true = found.agg(F.count_if(F.expr("severity.toxic AND toxic = 1")), F.count_if("severity.toxic"),
                                 F.count_if(F.col("toxic") == 1)).first()
    assert both / said > 0.8 and both / true > 0.8
    # Long texts match some telling words by chance; only those with many are toxic.
    words = F.udf(lambda t: len(distinct_words(t)), "INT", useArrow=False)
    long = found.filter(words("text") > 1000).select("severity.toxic", F.col("toxic").alias("label")).collect()
    assert {r.label for r in long} == {0, 1} and all(r.toxic == (r.label == 1) for r in long)


def test_query_on_odd_rows(spark, odd):
    assert document_severity(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
