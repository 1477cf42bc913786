"""Pairs leave the task that scores them as results only: nothing moves or joins them afterwards."""

from pyspark.sql import functions as F
from likewise.operators.neighbours import top_sharing_neighbours
from likewise.plans import similarity
from likewise.plans.inputs import flat_items


def assert_pairs_stay(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    after, found, _ = plan.partition("FlatMapGroupsInArrow")
    assert found and "Exchange" not in after and "Join" not in plan, plan


def test_sharing_pairs_are_not_shuffled(spark, odd):
    assert_pairs_stay(similarity.sharing_pairs(spark, odd))


def test_cosine_pairs_are_not_shuffled(spark, odd):
    assert_pairs_stay(similarity.cosine_pairs(spark, odd))


def test_strong_pairs_are_not_shuffled(spark, odd):
    assert_pairs_stay(similarity.strong_pairs(spark, odd))


def test_document_pairs_are_not_shuffled(spark, odd):
    assert_pairs_stay(similarity.document_pairs(spark, odd))


def test_all_pairs_are_not_joined(spark, odd):
    assert_pairs_stay(similarity.all_pairs(spark, odd))


def assert_only_best_leave(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "Join" not in plan, plan


def test_neighbours_need_no_join(spark, odd):
    assert_only_best_leave(similarity.sharing_neighbours(spark, odd))


def test_document_neighbours_need_no_join(spark, odd):
    items = flat_items(spark, odd).select(F.struct("doc_id").alias("item_id"), "title", "tokens")
    assert_only_best_leave(top_sharing_neighbours(items))


def test_exported_pairs_are_compressed(spark, odd):
    files = similarity.export_pair_table(spark, odd).inputFiles()
    assert files and all(f.endswith(".json.gz") for f in files)


def test_sharing_pairs_are_counted_in_blocks(spark, odd):
    plan = similarity.approx_sharing_pair_count(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "r_item_id" not in plan, plan
