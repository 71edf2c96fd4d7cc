"""SQL equivalents of the queries in :mod:`tillvine.plans.scoring`."""

from tillvine.plans.shared_sql import (
    MEASUREMENT_LIST,
    VERSIONS_CTE,
    WINES_CTE,
    nan_to_null,
    rank_auc,
)
from tillvine.sources.datasets import MEASUREMENTS


def _scoring_ctes(input_table: str, key: str, models_table: str) -> str:
    """Build CTEs that traverse each model's trees to score every row, ending in ``scores``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN r.{name}" for name in (*MEASUREMENTS, "is_red")
    )
    feature_value = f"CASE feature {when_clauses} END"
    return f"""
        nodes AS (SELECT run_id, model_kind, unnest(nodes, recursive := true) FROM {models_table}),
        walk AS (
            SELECT {key}, unnest(
                (SELECT list({{run_id: run_id, tree_no: tree_no, node_no: node_no}})
                 FROM nodes WHERE node_no = 0), recursive := true)
            FROM {input_table}
            UNION ALL
            SELECT {key}, run_id, tree_no,
                   CASE WHEN coalesce(isnan({feature_value}), true) THEN missing_node
                        WHEN {feature_value} < threshold THEN low_node ELSE high_node END
            FROM walk JOIN nodes USING (run_id, tree_no, node_no) JOIN {input_table} r USING ({key})
            WHERE feature IS NOT NULL),
        scores AS (
            SELECT {key}, run_id,
                   CASE model_kind WHEN 'forest' THEN avg(leaf_value)
                        ELSE 1 / (1 + exp(-sum(leaf_value))) END AS score
            FROM walk JOIN nodes USING (run_id, tree_no, node_no)
            GROUP BY {key}, run_id, model_kind)"""


BATCH_SCORES_CTES = f"""
    {VERSIONS_CTE},
    batches AS (SELECT DISTINCT * FROM wine_batches),
    released AS (
        SELECT * FROM saved_models
        WHERE run_id IN (SELECT run_id FROM staged WHERE stage IN ('production', 'staging'))),
    {_scoring_ctes("batches", "sample_id, batch_id", "released")},
    stage_scores AS (
        SELECT sample_id, batch_id, stage, score FROM scores JOIN staged USING (run_id)),
    predictions AS (
        SELECT sample_id, batch_id,
               (SELECT model_version FROM staged WHERE stage = 'production') AS model_version,
               score AS prediction
        FROM batches
        LEFT JOIN (FROM stage_scores WHERE stage = 'production') USING (sample_id, batch_id))"""

LOCAL_SCORES_CTE = (
    "local_scores AS (SELECT DISTINCT * FROM model_scores WHERE NOT isnan(score))"
)

_LABELLED_CTES = f"""
    {WINES_CTE}, {LOCAL_SCORES_CTE},
    labelled AS (
        SELECT model_name, model_version, score, label
        FROM local_scores JOIN wines USING (is_red, sample_id))"""

BATCH_PREDICTIONS = f"""
    WITH RECURSIVE {BATCH_SCORES_CTES}
    SELECT sample_id, batch_id, {MEASUREMENT_LIST}, is_red, model_version, prediction
    FROM wine_batches JOIN predictions USING (sample_id, batch_id)"""

RESCORED_PREDICTIONS = f"""
    WITH RECURSIVE {VERSIONS_CTE},
    batches AS (SELECT DISTINCT * FROM wine_batches),
    oldest AS (FROM versions WHERE model_name = 'wine_quality' ORDER BY model_version LIMIT 1),
    production AS (FROM staged WHERE stage = 'production'),
    used AS (
        FROM saved_models
        WHERE run_id IN (SELECT run_id FROM oldest UNION SELECT run_id FROM production)),
    {_scoring_ctes("batches", "sample_id, batch_id", "used")}
    SELECT sample_id, batch_id,
           (SELECT model_version FROM oldest) AS previous_version, a.score AS previous_prediction,
           (SELECT model_version FROM production) AS model_version, b.score AS prediction
    FROM wine_batches
    LEFT JOIN (FROM scores SEMI JOIN oldest USING (run_id)) a USING (sample_id, batch_id)
    LEFT JOIN (FROM scores SEMI JOIN production USING (run_id)) b USING (sample_id, batch_id)"""

_MISSING_INPUTS = ", ".join(
    f"CASE WHEN coalesce(isnan({name}), true) THEN '{name}' END"
    for name in (*MEASUREMENTS, "is_red")
)

SIGNATURE_VIOLATIONS = f"""
    WITH {WINES_CTE},
    optional AS (SELECT DISTINCT unnest([{_MISSING_INPUTS}]) AS name FROM wines),
    signature AS (
        SELECT position, name, EXISTS (FROM optional o WHERE o.name = c.name) AS allows_missing
        FROM unnest({[*MEASUREMENTS, "is_red", "prediction"]}) WITH ORDINALITY c (name, position)),
    judged AS (
        SELECT list_intersect(
            [{_MISSING_INPUTS}], (SELECT list(name) FROM signature WHERE NOT allows_missing)
        ) AS violations
        FROM wine_batches)
    SELECT position::INTEGER AS position, name AS column_name,
           if(name = 'prediction', 'output', 'input') AS role,
           if(name = 'is_red', 'int', 'double') AS data_type, allows_missing,
           (SELECT count(*) FROM judged WHERE list_contains(violations, name)) AS violation_count,
           (SELECT count(*) FROM judged WHERE len(violations) > 0) AS rejected_count,
           (SELECT count(*) FROM judged WHERE len(violations) = 0) AS scored_count
    FROM signature"""

CURRENT_PREDICTIONS = f"""
    WITH RECURSIVE {BATCH_SCORES_CTES}
    SELECT sample_id, batch_id, measured_at, prediction
    FROM batches JOIN predictions USING (sample_id, batch_id)
    QUALIFY row_number() OVER (
        PARTITION BY sample_id ORDER BY measured_at DESC NULLS LAST, batch_id DESC) = 1"""

STAGING_VS_PRODUCTION_SCORES = f"""
    WITH RECURSIVE {BATCH_SCORES_CTES}
    SELECT batch_id, count(*) AS wine_count, avg(p.score) AS production_mean,
           avg(s.score) AS staging_mean, avg(abs(p.score - s.score)) AS mean_gap,
           max(abs(p.score - s.score)) AS max_gap
    FROM stage_scores p JOIN stage_scores s USING (sample_id, batch_id)
    WHERE p.stage = 'production' AND s.stage = 'staging' GROUP BY batch_id"""

MODEL_COMPARISON = f"""
    WITH RECURSIVE {WINES_CTE}, {_scoring_ctes("wines", "is_red, sample_id", "saved_models")},
    labelled AS (SELECT run_id, score, label FROM scores JOIN wines USING (is_red, sample_id))
    SELECT run_id, model_kind, count(score) AS wine_count, avg(score) AS mean_score, auc,
           (row_number() OVER (ORDER BY auc DESC NULLS LAST, run_id))::int AS position
    FROM saved_models
    LEFT JOIN labelled USING (run_id)
    LEFT JOIN ({rank_auc("labelled", "run_id", "round(score, 9)")}) USING (run_id)
    GROUP BY run_id, model_kind, auc"""

MODEL_IMPORTANCE = """
    WITH nodes AS (SELECT run_id, unnest(nodes, recursive := true) FROM saved_models),
    shares AS (
        SELECT run_id, feature, count(gain) AS split_count,
               coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY run_id), 0), 0)
                   AS importance
        FROM (SELECT run_id, unnest(input_names) AS feature FROM saved_models)
        LEFT JOIN nodes USING (run_id, feature) GROUP BY run_id, feature)
    SELECT *, (row_number() OVER (
        PARTITION BY run_id ORDER BY round(importance, 9) DESC, feature))::int AS position
    FROM shares"""

VERSION_AUC = (
    f"WITH {_LABELLED_CTES} {rank_auc('labelled', 'model_name, model_version')}"
)

BINNED_VERSION_AUC = f"""
    WITH {_LABELLED_CTES} {rank_auc("labelled", "model_name, model_version", "floor(score * 1024)")}"""

ROC_CURVES = f"""
    WITH {_LABELLED_CTES}
    SELECT model_name, model_version, score AS threshold,
           (sum(sum(label)) OVER downwards)::bigint AS true_positives,
           (sum(sum(1 - label)) OVER downwards)::bigint AS false_positives,
           true_positives / nullif(sum(sum(label)) OVER whole, 0) AS true_positive_rate,
           false_positives / nullif(sum(sum(1 - label)) OVER whole, 0) AS false_positive_rate
    FROM labelled GROUP BY model_name, model_version, score
    WINDOW whole AS (PARTITION BY model_name, model_version),
           downwards AS (PARTITION BY model_name, model_version ORDER BY score DESC)"""

SERVING_PARITY = f"""
    WITH {LOCAL_SCORES_CTE}
    SELECT request_id, item_no, model_name, model_version,
           {nan_to_null("prediction")} AS served_score, score AS local_score,
           CASE WHEN served_score IS NULL THEN 'no_served' WHEN score IS NULL THEN 'no_local'
                WHEN abs(served_score - score) <= 1e-6 THEN 'match' ELSE 'mismatch' END AS verdict
    FROM (SELECT DISTINCT * FROM served_scores WHERE status_code = 200)
    LEFT JOIN local_scores USING (model_name, model_version, is_red, sample_id)"""

STAGE_AUDIT = """
    WITH items AS (
        SELECT *, coalesce(
            (SELECT lower(arg_max(e.stage, e.event_seq)) FROM model_events e
             WHERE e.model_name = s.model_name AND e.model_version = s.model_version
               AND e.event_time <= s.requested_at),
            'unregistered') AS stage
        FROM (SELECT DISTINCT * FROM served_scores) s)
    SELECT model_name, model_version, stage, count(DISTINCT request_id) AS request_count,
           count(*) AS item_count, min(requested_at) AS first_request,
           max(requested_at) AS last_request
    FROM items GROUP BY ALL"""
