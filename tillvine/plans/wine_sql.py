"""SQL equivalents of the :mod:`tillvine.plans.wine` queries."""

from tillvine.plans.shared_sql import (
    BOX_PLOT_COLUMNS,
    MEASUREMENT_LIST,
    WINES_CTE,
    iqr_fences,
    unpivot,
    nan_to_null,
    rank_auc,
)
from tillvine.sources.datasets import MEASUREMENTS

_INPUT_COLUMNS = (*MEASUREMENTS, "is_red")
_NULL_CHECK_COLUMNS = (*MEASUREMENTS, "quality", "is_red")

_READINGS_CTES = f"""
    {WINES_CTE},
    readings AS (
        SELECT * FROM ({unpivot("wines", "is_red, sample_id, label", MEASUREMENTS)})
        WHERE NOT isnan(value)),
    boxes AS ({iqr_fences("readings", "feature, label")})"""

PREVIEW = f"""
    WITH {WINES_CTE}
    SELECT (row_number() OVER (ORDER BY is_red DESC, sample_id))::int AS position,
           is_red, sample_id, {MEASUREMENT_LIST}, quality
    FROM wines QUALIFY position <= 5"""

QUALITY_HISTOGRAM = f"""
    WITH {WINES_CTE}
    SELECT quality, label, count(*) AS wine_count, count(*) FILTER (is_red = 1) AS red_count,
           count(*) FILTER (is_red = 0) AS white_count, count(*) / sum(count(*)) OVER () AS share
    FROM wines WHERE quality IS NOT NULL GROUP BY quality, label"""

FEATURE_HISTOGRAMS = f"""
    WITH {_READINGS_CTES},
    ranges AS (
        SELECT feature, min(value) AS low, (max(value) - min(value)) / 50 AS width
        FROM readings GROUP BY feature),
    binned AS (
        SELECT feature, value,
               CASE WHEN width = 0 THEN 1
                    ELSE least(floor((value - low) / width + 1e-9) + 1, 50) END AS bin_no
        FROM readings JOIN ranges USING (feature))
    SELECT feature, bin_no::int AS bin_no, low + (bin_no - 1) * width AS bin_low,
           low + bin_no * width AS bin_high, count(value) AS value_count
    FROM (SELECT *, unnest(range(1, 51)) AS bin_no FROM ranges)
    LEFT JOIN binned USING (feature, bin_no) GROUP BY ALL"""

BOX_PLOTS = f"""
    WITH {_READINGS_CTES}
    SELECT feature, label, {BOX_PLOT_COLUMNS}
    FROM readings JOIN boxes USING (feature, label) GROUP BY ALL"""

OUTLIERS = f"""
    WITH {_READINGS_CTES}
    SELECT is_red, sample_id, feature, label, value AS reading,
           CASE WHEN value < fence_low THEN 'low' ELSE 'high' END AS side
    FROM readings JOIN boxes USING (feature, label)
    WHERE value NOT BETWEEN fence_low AND fence_high"""

BOX_PLOT_COMPARISON = f"""
    WITH {_READINGS_CTES}
    SELECT feature, good.median AS good_median, other.q1 AS other_q1,
           other.median AS other_median, other.q3 AS other_q3,
           CASE WHEN good.median IS NULL OR other.median IS NULL THEN NULL
                WHEN good.median > other.q3 + 1e-9 THEN 'above'
                WHEN good.median < other.q1 - 1e-9 THEN 'below' ELSE 'inside' END AS verdict
    FROM (SELECT unnest({list(MEASUREMENTS)}) AS feature)
    LEFT JOIN (SELECT * FROM boxes WHERE label = 1) good USING (feature)
    LEFT JOIN (SELECT * FROM boxes WHERE label = 0) other USING (feature)"""

SINGLE_PREDICTORS = f"""
    WITH {WINES_CTE},
    inputs AS (SELECT * FROM ({unpivot("wines", "label", _INPUT_COLUMNS)}) WHERE NOT isnan(value))
    SELECT feature, count(value) AS value_count,
           CASE WHEN min(value) < max(value) AND min(label) < max(label)
                THEN corr(value, label) END AS correlation,
           auc
    FROM (SELECT unnest({list(_INPUT_COLUMNS)}) AS feature)
    LEFT JOIN inputs USING (feature)
    LEFT JOIN ({rank_auc("inputs", "feature", "value")}) USING (feature)
    GROUP BY feature, auc"""

BATCH_RANGE_CHECK = f"""
    WITH {_READINGS_CTES},
    batches AS (SELECT DISTINCT * FROM wine_batches),
    delivered AS (
        SELECT batch_id, feature, {nan_to_null("value")} AS value
        FROM ({unpivot("batches", "batch_id", MEASUREMENTS)}))
    SELECT batch_id, feature, count(value) AS value_count, count(*) - count(value) AS missing_count,
           avg(value) AS mean_value,
           count(*) FILTER (value NOT BETWEEN fence_low AND fence_high) AS outside_count
    FROM delivered LEFT JOIN ({iqr_fences("readings", "feature")}) USING (feature) GROUP BY ALL"""

MISSING_BY_COLUMN = f"""
    WITH {WINES_CTE}
    SELECT feature AS column_name, count(label) - count(value) AS null_count,
           count(*) FILTER (isnan(value)) AS nan_count, null_count + nan_count > 0 AS has_missing
    FROM (SELECT unnest({list(_NULL_CHECK_COLUMNS)}) AS feature)
    LEFT JOIN ({unpivot("wines", "label", _NULL_CHECK_COLUMNS)}) USING (feature) GROUP BY feature"""
