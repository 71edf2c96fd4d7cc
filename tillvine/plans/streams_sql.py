"""SQL equivalents of the :mod:`tillvine.plans.streams` queries that have no batch counterpart."""

from tillvine.plans.scoring_sql import BATCH_SCORES_CTES, LOCAL_SCORES_CTE
from tillvine.plans.shared_sql import SALES_CTES, VERSIONS_CTE

DAILY_COUNTRY_REVENUE = f"""
    WITH {SALES_CTES}
    SELECT sale_date, country, count(*) AS line_count, sum(total) AS total_sum
    FROM sales GROUP BY ALL"""

DELIVERY_PREDICTIONS = f"WITH RECURSIVE {BATCH_SCORES_CTES} SELECT * FROM predictions"

PRODUCTION_MODELS = f"""
    WITH {VERSIONS_CTE}
    SELECT model_name, count(*) AS version_count,
           max(model_version) FILTER (stage = 'production') AS production_version,
           arg_max(run_id, model_version) FILTER (stage = 'production') AS run_id
    FROM versions GROUP BY model_name"""

DAILY_PARITY = f"""
    WITH {LOCAL_SCORES_CTE},
    items AS (
        SELECT *, CASE WHEN status_code = 200 AND NOT isnan(prediction)
                       THEN abs(prediction - score) END AS gap
        FROM (SELECT DISTINCT * FROM served_scores)
        LEFT JOIN local_scores USING (model_name, model_version, is_red, sample_id))
    SELECT model_name, model_version, requested_at::date AS request_date, count(*) AS item_count,
           count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed_count,
           count(gap) AS compared_count, count(*) FILTER (gap > 1e-6) AS mismatch_count
    FROM items GROUP BY ALL"""
