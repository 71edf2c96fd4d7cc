"""SQL equivalents of the :mod:`tillvine.plans.tracking` queries."""

from tillvine.plans.shared_sql import RUNS_CTE, VERSIONS_CTE, parse_decimal, unpivot

_PARAMETERS = (
    "max_depth",
    "learning_rate",
    "reg_alpha",
    "reg_lambda",
    "min_child_weight",
)
_NEWEST_FIRST = "start_time DESC, run_id"
_BEST_FIRST = f"auc DESC NULLS LAST, {_NEWEST_FIRST}"

_TYPED_PARAMETERS = ", ".join(
    f"""{parse_decimal(f"params['{name}']")} AS {name}""" for name in _PARAMETERS
)

_TRIALS_CTES = f"""
    {RUNS_CTE},
    children AS (SELECT *, {_TYPED_PARAMETERS} FROM runs WHERE parent_run_id IS NOT NULL),
    trials AS (SELECT * FROM children WHERE params['learning_rate'] IS NOT NULL)"""

_PRODUCTION_CTES = f"""
    {RUNS_CTE}, {VERSIONS_CTE},
    production AS (
        SELECT model_name, max(model_version) AS model_version, count(*) AS production_count,
               arg_max(run_id, model_version) AS run_id
        FROM versions WHERE stage = 'production' GROUP BY model_name)"""

_NEW_VERSION = """
    SELECT 'wine_quality',
           (SELECT coalesce(max(model_version), 0) + 1 FROM versions
            WHERE model_name = 'wine_quality'),
           run_id, 'production', true
    FROM chosen"""

NEWEST_BY_NAME = f"""
    WITH {RUNS_CTE}
    SELECT experiment_id, run_name,
           count(*) OVER (PARTITION BY experiment_id, run_name) AS run_count,
           run_id, start_time, model_path, auc
    FROM runs WHERE run_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id, run_name ORDER BY {_NEWEST_FIRST}) = 1"""

NIGHTLY_RUNS = f"""
    WITH {RUNS_CTE}
    SELECT row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS position,
           run_id, experiment_id, run_name, start_time, auc
    FROM runs WHERE tags['source'] = 'nightly_job'"""

BEST_PER_EXPERIMENT = f"""
    WITH {RUNS_CTE}
    SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS scored_runs,
           run_id, auc, model_path
    FROM runs WHERE auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY {_BEST_FIRST}) = 1"""

FAMILY_ROOTS = f"""
    WITH RECURSIVE {RUNS_CTE},
    family AS (
        SELECT run_id, run_id AS root_run_id, 0 AS depth, parent_run_id IS NOT NULL AS orphaned, auc
        FROM runs WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM runs)
        UNION ALL
        SELECT child.run_id, root_run_id, depth + 1, orphaned, child.auc
        FROM family JOIN runs child ON child.parent_run_id = family.run_id)
    SELECT * EXCLUDE (auc), count(*) OVER (PARTITION BY root_run_id) AS family_size,
           max(auc) OVER (PARTITION BY root_run_id) AS family_best_auc
    FROM family"""

MERGED_METRICS = """
    WITH entries AS (
        SELECT run_id, unnest(map_keys(metrics)) AS metric_name,
               unnest(map_values(metrics)) AS old_value
        FROM ml_runs),
    latest AS (
        SELECT run_id, metric_name, metric_value AS new_value
        FROM run_metrics SEMI JOIN ml_runs USING (run_id) WHERE NOT isnan(metric_value)
        QUALIFY row_number() OVER (
            PARTITION BY run_id, metric_name
            ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1)
    SELECT run_id, metric_name, coalesce(new_value, old_value) AS metric_value,
           CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM (FROM entries WHERE NOT isnan(old_value)) FULL JOIN latest USING (run_id, metric_name)"""

EARLY_STOPS = """
    WITH curves AS (
        SELECT run_id, step, metric_value AS loss FROM run_metrics
        WHERE metric_name = 'test-logloss' AND NOT isnan(metric_value)
        QUALIFY row_number() OVER (
            PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC) = 1),
    marked AS (
        SELECT *, coalesce(loss < min(loss) OVER (
            PARTITION BY run_id ORDER BY step
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
        FROM curves),
    waited AS (
        SELECT *, step - max(step) FILTER (improves) OVER (PARTITION BY run_id ORDER BY step)
                  AS wait
        FROM marked),
    stopped AS (
        SELECT *, min(step) FILTER (wait >= 50) OVER (PARTITION BY run_id) AS stop_step,
               improves AND coalesce(step < stop_step, true) AS counts
        FROM waited)
    SELECT run_id, count(*) AS step_count, max(step) FILTER (counts) AS best_step,
           min(loss) FILTER (counts) AS best_loss, stop_step
    FROM stopped GROUP BY run_id, stop_step"""

TRIAL_TABLE = f"""
    WITH {_TRIALS_CTES}
    SELECT run_id, parent_run_id, {", ".join(_PARAMETERS)}, auc, -auc AS loss,
           (row_number() OVER (PARTITION BY parent_run_id ORDER BY {_BEST_FIRST}))::int AS position,
           max(auc) OVER (PARTITION BY parent_run_id ORDER BY start_time) AS best_so_far
    FROM trials"""

PARAMETER_CORRELATION = f"""
    WITH {_TRIALS_CTES}
    SELECT experiment_id, feature AS parameter, count(*) AS trial_count,
           CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(auc) < max(auc)
                THEN corr(x, auc) END AS correlation
    FROM (SELECT *, CASE WHEN feature = 'max_depth' THEN value ELSE ln(value) END AS x
          FROM ({unpivot("children", "experiment_id, auc", _PARAMETERS)})
          WHERE auc IS NOT NULL AND value > 0)
    GROUP BY experiment_id, feature"""

TOP_PARAMETER_RANGES = f"""
    WITH {_TRIALS_CTES},
    best AS (
        SELECT * FROM trials WHERE auc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY {_BEST_FIRST})
                <= ceil(count(*) OVER (PARTITION BY experiment_id) / 10))
    SELECT experiment_id, feature AS parameter, count(*) AS value_count, min(value) AS low_value,
           median(value) AS median_value, max(value) AS high_value
    FROM ({unpivot("best", "experiment_id", _PARAMETERS)}) WHERE value IS NOT NULL GROUP BY ALL"""

SWEEPS_AGAINST_BASELINE = f"""
    WITH {_TRIALS_CTES},
    results AS (
        SELECT parent_run_id, count(*) AS trial_count, max(auc) AS best_auc
        FROM trials GROUP BY ALL)
    SELECT s.run_id AS sweep_run_id, s.experiment_id, trial_count, best_auc,
           b.run_id AS baseline_run_id, b.auc AS baseline_auc, best_auc > b.auc AS improved
    FROM runs s JOIN results r ON r.parent_run_id = s.run_id
    LEFT JOIN runs b ON b.experiment_id = s.experiment_id AND b.start_time <= s.start_time
                    AND b.run_name = 'untuned_random_forest' AND b.auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.run_id ORDER BY b.start_time DESC, b.run_id) = 1"""

CURRENT_STAGES = """
    SELECT model_name, model_version, arg_max(run_id, event_seq) AS run_id,
           lower(arg_max(stage, event_seq)) AS stage,
           arg_min(event_time, event_seq) AS registered_at,
           arg_max(event_time, event_seq) AS updated_at, count(DISTINCT event_seq) AS event_count
    FROM model_events GROUP BY model_name, model_version"""

STAGE_HISTORY = """
    WITH starts AS (
        SELECT * FROM (SELECT DISTINCT * REPLACE (lower(stage) AS stage) FROM model_events)
        QUALIFY stage IS DISTINCT FROM
                lag(stage) OVER (PARTITION BY model_name, model_version ORDER BY event_seq))
    SELECT model_name, model_version, (row_number() OVER moves)::int AS period_no, stage,
           event_time AS valid_from, lead(event_time) OVER moves AS valid_to
    FROM starts WINDOW moves AS (PARTITION BY model_name, model_version ORDER BY event_seq)"""

PRODUCTION_VERSIONS = f"""
    WITH {_PRODUCTION_CTES}
    SELECT production.*, model_path, auc FROM production LEFT JOIN runs USING (run_id)"""

PROMOTION_CANDIDATES = f"""
    WITH {_PRODUCTION_CTES},
    candidates AS (
        SELECT experiment_id, run_id AS candidate_run_id, auc AS candidate_auc
        FROM runs WHERE model_path IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY {_BEST_FIRST}) = 1)
    SELECT model_name, model_version, auc AS production_auc, candidate_run_id, candidate_auc
    FROM production JOIN runs USING (run_id) JOIN candidates USING (experiment_id)
    WHERE candidate_auc > auc"""

VERSIONS_AFTER_BASELINE_RELEASE = f"""
    WITH {RUNS_CTE}, {VERSIONS_CTE},
    chosen AS (
        SELECT run_id FROM runs WHERE run_name = 'untuned_random_forest' AND model_path IS NOT NULL
        ORDER BY {_NEWEST_FIRST} LIMIT 1)
    SELECT *, false AS changed FROM versions UNION ALL {_NEW_VERSION}"""

VERSIONS_AFTER_PROMOTION = f"""
    WITH {RUNS_CTE}, {VERSIONS_CTE},
    chosen AS (
        SELECT run_id FROM runs WHERE auc IS NOT NULL AND model_path IS NOT NULL
        ORDER BY {_BEST_FIRST} LIMIT 1),
    marked AS (
        SELECT *, model_name = 'wine_quality' AND stage = 'production' AND EXISTS (FROM chosen)
                  AS changed
        FROM versions)
    SELECT * REPLACE (CASE WHEN changed THEN 'archived' ELSE stage END AS stage) FROM marked
    UNION ALL {_NEW_VERSION}"""

VERSIONS_AFTER_STAGING_PROMOTION = f"""
    WITH {VERSIONS_CTE},
    moved AS (
        SELECT *,
               CASE WHEN model_name <> 'wine_quality' OR chosen IS NULL THEN NULL
                    WHEN model_version = chosen THEN 'production'
                    WHEN stage = 'production' THEN 'archived' END AS new_stage
        FROM (SELECT *, (SELECT model_version FROM staged WHERE stage = 'staging') AS chosen
              FROM versions))
    SELECT model_name, model_version, run_id, coalesce(new_stage, stage) AS stage,
           new_stage IS NOT NULL AS changed
    FROM moved"""
