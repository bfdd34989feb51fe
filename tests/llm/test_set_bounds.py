"""Near-duplicates: the bound that spares full comparisons, exact limits, and the pipeline's verdicts on odd rows. Texts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from casewise.llm.near_duplicates import most_shared, near_duplicates, sketch
from casewise.llm.quality_rules import bucket_counts, judge, likely_rows, log_ratios, trusted_documents


def test_bound_is_never_too_low_and_mostly_close():
    dice, close = np.random.default_rng(1), 0
    for _ in range(300):
        common, left, right = (dice.integers(0, 2**63, dice.integers(0, n), dtype=np.uint64) for n in (3000, 600, 2000))
        x, y = np.union1d(common, left), np.union1d(common, right)
        shared, total = len(np.intersect1d(x, y)), len(x) + len(y)
        if len(x) and len(y):
            most = most_shared(sketch(x), sketch(y), total)
            assert shared <= most
            if total - 2 * shared < 0.3 * total:
                close += 1
                assert most <= shared + 0.06 * total + 5
    assert close > 20


def test_a_share_just_under_the_limit_is_no_link(spark):
    words = [f"w{i}" for i in range(300_002)]
    least = -(-85 * 300_000 // 100)
    rows = [(1, " ".join(words)), (2, " ".join(words[:least + 2])), (3, " ".join(words[:least - 3]))]
    linked = near_duplicates(spark.createDataFrame(rows[:2], "doc_id long, text string"), 3, 85).where("component_id = 1").count()
    apart = near_duplicates(spark.createDataFrame(rows[::2], "doc_id long, text string"), 3, 85).where("component_id = 1").count()
    assert (linked, apart) == (2, 1)


def test_pipeline_judges_rows_without_an_id_of_their_own(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    clean = [" ".join(f"{place}{i}" for i in range(60)) for place in ("a", "b", "c")]
    rows = [(None, clean[0]), (None, "too short"), (5, "too short"), (5, clean[1]), (5, clean[1]), (6, clean[2]), (7, clean[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = pipeline._without(docs, judge(docs, docs.limit(0)))
    assert sorted((r.doc_id or 0, r.text) for r in judged.collect()) == sorted((i or 0, t) for i, t in rows if t != "too short")
    unique = pipeline.drop_near_duplicates(spark, docs.where("text <> 'too short'"), "")
    assert sorted((r.doc_id or 0, r.text) for r in unique.collect()) == [(0, clean[0]), (5, clean[1]), (6, clean[2])]


def test_every_good_document_is_trusted(spark):
    labels = spark.range(25_000).selectExpr("id AS doc_id", "1 AS quality", "IF(id % 100 = 0, 1, 0) AS toxic")
    assert trusted_documents(labels.unionByName(labels)).count() == 24_750


def test_few_untrusted_texts_are_shuffled(spark):
    docs = spark.range(20_000).selectExpr("if(id % 100 = 7, null, id) AS doc_id", "concat('text ', id) AS text")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 20_000, 50), 0, None]], "doc_id long")
    likely = {r.doc_id for r in likely_rows(docs, ids).collect()}
    assert set(range(0, 20_000, 50)) <= likely and len(likely) < 420


def test_texts_are_sifted_before_the_exact_join(spark, monkeypatch):
    counted = []
    monkeypatch.setattr("casewise.llm.quality_rules.bucket_counts", lambda df, name: counted.append(df) or bucket_counts(df, name))
    docs = spark.createDataFrame([(1, "aaaa"), (1, "aaaab"), (2, "bbbb"), (None, "cccc")], "doc_id long, text string")
    ratios = log_ratios(docs, spark.createDataFrame([(1,), (1,), (None,), (9,)], "doc_id long"))
    assert sorted(r.text for r in counted[0].collect()) == ["aaaa", "aaaab"] and ratios.max() > 0 > ratios.min()
    plan = counted[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.index("ShuffledHashJoin") < plan.index("BroadcastHashJoin") and "SortMergeJoin" not in plan
