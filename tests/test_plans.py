"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tillvine.plans import landing, retail, scoring, wine


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_top_customers_uses_column_pruning_predicate_pushdown_and_one_shuffle(plan):
    plan_text = plan(retail.retail_top_customers)
    assert (
        "ReadSchema: struct<quantity:string,unit_price:string,customer_id:string>"
        in plan_text
    )
    assert "GreaterThan(quantity,0)" in plan_text
    assert parse_plan_operators(plan_text).count("Exchange") == 1
    assert "TakeOrderedAndProject" in parse_plan_operators(plan_text)


def test_top_customers_per_country_applies_group_limit_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(retail.retail_top_customers_per_country)
    )


@pytest.mark.parametrize("query", [retail.retail_clean, wine.wine_stable_split])
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan, query):
    assert not re.search("Exchange|Python", plan(query))


def test_batch_scoring_uses_one_arrow_eval_and_no_shuffle(plan):
    operators = parse_plan_operators(plan(scoring.batch_inference_job))
    assert operators.count("ArrowEvalPython") == 1
    assert "Exchange" not in operators


def test_file_listing_prunes_content_column(plan):
    assert (
        "content"
        not in re.search("ReadSchema: .*", plan(landing.landing_file_listing))[0]
    )


def test_anonymous_lines_filter_is_pushed_down(plan):
    plan_text = plan(retail.retail_anonymous_lines)
    assert "Or(IsNull(customer_id),EqualTo(customer_id,123456))" in plan_text


@pytest.mark.parametrize(
    "query", [wine.wine_quality_histogram, landing.wine_ingest_job]
)
def test_scans_red_and_white_wines_once_each(plan, query):
    assert (
        len(re.findall(r"^\(\d+\) Scan (parquet|text|csv)", plan(query), re.MULTILINE))
        == 2
    )
