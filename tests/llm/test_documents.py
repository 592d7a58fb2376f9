"""Pseudonyms, quality scores, mixing and the corpus pipeline."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from basketflow.llm.mixing import mix_documents, plan_mix
from basketflow.llm.pseudonyms import DAYS, check_sum, feistel, permuted_digits, pseudonymise
from basketflow.llm.quality import keep_good_documents, score_quality


def test_pseudonyms_keep_format_and_links(spark):
    """All personal data here is made up for the test."""
    texts = ["card 4041894974608795, 4041 8949 7460 8795", "4041894974608795 and 4041894974608796",
             "2024-02-29 and 2023-02-30", "10.20.30.40 999.1.1.1", "me.42@mail.example.com", "version 4.0, 1234567", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonymise(df, "key").collect()}
    new = got[1][0].split()[0]
    assert new != "4041894974608795" and got[1] == (f"{new} and 4041894974608796", 1)
    assert got[0] == (f"card {new}, {new[:4]} {new[4:8]} {new[8:12]} {new[12:]}", 2)
    assert spark.range(1).select(check_sum(F.lit(new)) % 10).first()[0] == 0
    assert got[2][0].endswith(" and 2023-02-30") and got[2][1] == got[3][1] == got[4][1] == 1
    assert got[5] == (texts[5], 0) and got[6] == (None, 0) and got[7] == ("", 0)
    assert pseudonymise(df, "other").where("doc_id = 1").first().text != got[1][0]


@pytest.mark.parametrize("value, shape", [
    ("+91 98765 43210", r"\+91 \d{5} \d{5}"), ("+33 6 12 34 56 78", r"\+33 \d \d\d \d\d \d\d \d\d"), ("+919876543210", r"\+91\d{10}"),
    ("555.123.4567", r"\d{3}\.\d{3}\.\d{4}"), ("3782 822463 10005", r"\d{4} \d{6} \d{5}"), ("12/31/2024", r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}"),
    ("password: hunter2", "password: [0-9a-f]{7}"), ("Password=open,Sesame!", "Password=[0-9a-f]{12}"), ('"password": "swordfish"', '"password": "[0-9a-f]{9}"')])
def test_pseudonyms_of_other_forms(spark, value, shape):
    """All personal data here is made up for the test."""
    df = spark.createDataFrame([(f"See {value} 2024-05-06.",)], "text string")
    got = pseudonymise(df, "key").first()
    assert re.fullmatch(rf"See {shape} \d{{4}}-\d\d-\d\d\.", got.text) and value not in got.text and "2024-05-06" not in got.text
    assert got.n_replaced == 2


def test_month_first_dates_stay_apart(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1900-01-01', DATE'2100-12-31')) AS day").where("day(day) > 12")
    new = pseudonymise(days.select(F.date_format("day", "MM/dd/yyyy").alias("text")), "key")
    assert {r.text for r in new.collect()} == {r.day.strftime("%m/%d/%Y") for r in days.collect()}


def test_permutations_have_an_inverse(spark):
    n = DAYS[0] * DAYS[1]
    days = spark.range(n).select(feistel(F.floor(F.col("id") / DAYS[1]), F.col("id") % DAYS[1], *DAYS, "key", "date"))
    assert days.distinct().count() == n
    digits = spark.range(1000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "x"))
    assert digits.distinct().count() == 1000


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels)
    held = scored.join(labels, "doc_id").where("held_out").select("score", "predicted", "quality").toPandas()
    good, bad = held[held.quality == 1], held[held.quality == 0]
    assert sum((good.score > s).mean() for s in bad.score) / len(bad) > 0.95 and good.predicted.mean() > 0.95
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert score_quality(odd.union(docs.select("doc_id", "text")), labels).where("score IS NULL OR isnan(score)").count() == 0


def test_documents_without_id_are_judged_by_their_text(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    nameless = docs.where("doc_id % 3 = 0").select(F.lit(None).cast("long").alias("doc_id"), "text")
    both = docs.where("doc_id % 3 != 0").union(nameless)
    want = score_quality(both, labels).where("predicted = 1").groupBy(F.col("doc_id").isNull()).count().collect()
    got = keep_good_documents(both, labels).groupBy(F.col("doc_id").isNull()).count().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and dict(map(tuple, got))[True] < nameless.count()


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(3000)] + [(5000, None, "a"), (5001, "x y", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(docs).toPandas()
    assert len(plan) == len(rows) and (plan.taken <= 3 * plan["size"]).all()
    by_source = plan.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert ((by_source.taken - by_source.target).abs() <= 7).all()  # the longest document
    assert plan.drop_duplicates(["source_size", "target"]).target.sum() == pytest.approx(plan["size"].sum())
    again = plan_mix(docs.repartition(5)).toPandas()
    assert plan.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert mix_documents(docs).count() == plan.copies.sum()
    assert plan_mix(docs.where("false")).count() == 0


def test_long_host_and_no_labels(spark):
    """Made-up address with very many parts, and documents without anything to learn from."""
    address = "me@" + "a." * 100_000 + "com"
    row = pseudonymise(spark.createDataFrame([(f"Write to {address} now",)], "text string"), "key").first()
    assert row.n_replaced == 1 and address not in row.text and row.text.endswith(" now")
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.score, r.predicted) for r in score_quality(docs, labels).collect()} == {(0.5, 1)}
    assert keep_good_documents(docs, labels).count() == 2
    for none in (score_quality(docs.where("false"), labels), pseudonymise(docs.where("false"), "key")):
        assert none.count() == 0
