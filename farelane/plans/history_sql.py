"""Independent DuckDB reference queries for the `history` plans."""

from __future__ import annotations

from farelane.plans.shared_sql import (
    finite_or_null_sql,
    json_number_sql,
    json_string_sql,
    json_field_sql,
    parse_strict_json_sql,
)

_PARSED_REPORTS = f"""
SELECT *, {json_field_sql("results", "best_model")} AS winner
FROM (
    SELECT *, {json_string_sql(json_field_sql("document", "'best_model'"))} AS best_model,
           {json_field_sql("document", "'all_results'")} AS results,
           {json_field_sql("document", "'majority_class_baseline_accuracy'")} AS stated_baseline
    FROM (SELECT *, {parse_strict_json_sql("report_json")} AS document FROM metric_reports)
)
"""


def _best_model_metric_sql(metric: str, data_type: str = "DOUBLE") -> str:
    return json_number_sql(json_field_sql("winner", f"'{metric}'"), data_type)


READ_METRIC_REPORTS = f"""
WITH candidates AS (
    SELECT *, {json_field_sql("results", "model_name")} AS metrics
    FROM (SELECT *, unnest(list_distinct(json_keys(results))) AS model_name FROM ({_PARSED_REPORTS}))
), unreadable AS (
    SELECT report_id FROM ({_PARSED_REPORTS}) WHERE json_type(results) IS DISTINCT FROM 'OBJECT'
    UNION SELECT report_id FROM candidates WHERE json_type(metrics) IS DISTINCT FROM 'OBJECT'
)
SELECT report_id, model_name, metric_name, {json_number_sql(json_field_sql("metrics", "metric_name"))} AS metric_value,
       best_model IS NOT DISTINCT FROM model_name AS is_best, {json_number_sql("stated_baseline")} AS baseline,
       true AS readable
FROM (SELECT *, unnest(list_distinct(json_keys(metrics))) AS metric_name FROM candidates)
WHERE report_id NOT IN (FROM unreadable)
UNION ALL BY NAME SELECT report_id, false AS readable FROM unreadable
"""

PRICE_QUALITY_GATE = f"""
SELECT report_id, experiment, best_model, r2,
       CASE WHEN r2 IS NULL THEN 'unreadable' WHEN r2 < 0.9 THEN 'blocked' ELSE 'passed' END AS verdict,
       last_value(if(r2 >= 0.9, report_id, NULL) IGNORE NULLS)
           OVER (PARTITION BY experiment ORDER BY written_at, report_id) AS serving_report_id
FROM (SELECT *, {_best_model_metric_sql("R2")} AS r2 FROM ({_PARSED_REPORTS}) WHERE task_kind = 'price')
"""

MODEL_INFO = f"""
SELECT * FROM (SELECT DISTINCT experiment FROM metric_reports WHERE task_kind = 'price')
LEFT JOIN (
    SELECT experiment, written_at, report_id, best_model AS model_name,
           {_best_model_metric_sql("MAE")} AS mae, {_best_model_metric_sql("RMSE")} AS rmse, {_best_model_metric_sql("R2")} AS r2
    FROM ({_PARSED_REPORTS}) WHERE task_kind = 'price' AND r2 >= 0.9
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY written_at DESC, report_id DESC) = 1
) USING (experiment)
"""

NEAR_BASELINE_REPORTS = f"""
SELECT report_id, best_model, {_best_model_metric_sql("accuracy")} AS accuracy, {json_number_sql("stated_baseline")} AS baseline,
       coalesce({_best_model_metric_sql("accuracy", "DECIMAL(30, 20)")} <= {json_number_sql("stated_baseline", "DECIMAL(30, 20)")} + 0.03,
                accuracy <= baseline + 0.03) AS near_baseline
FROM ({_PARSED_REPORTS}) WHERE task_kind = 'gender'
"""

_IS_ELIGIBLE_RUN = "run_status = 'FINISHED' AND isfinite(rmse)"

BEST_RUN_PER_INVOCATION = f"""
SELECT * FROM (
    SELECT invocation_id, count(*) AS logged_runs, count(*) FILTER ({_IS_ELIGIBLE_RUN}) AS competing_runs
    FROM tracked_runs GROUP BY ALL
) LEFT JOIN (
    SELECT invocation_id, run_id, model_name, {finite_or_null_sql("mae")} AS mae, rmse, {finite_or_null_sql("r2")} AS r2
    FROM tracked_runs WHERE {_IS_ELIGIBLE_RUN}
    QUALIFY row_number() OVER (PARTITION BY invocation_id ORDER BY rmse, started_at, run_id) = 1
) USING (invocation_id)
"""

COMPARE_RUN_SETTINGS = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY experiment ORDER BY best_rmse, best_run_id) AS INTEGER) AS settings_rank
FROM (
    SELECT experiment, model_name, settings_text, count(*) AS run_count, avg(rmse) AS mean_rmse,
           min(rmse) AS best_rmse, first(run_id ORDER BY rmse, run_id) AS best_run_id
    FROM (
        SELECT *, list_sort(list_distinct([p.param || '=' || p.setting FOR p IN params])) AS entries,
               coalesce(array_to_string(entries, ','), '') AS settings_text
        FROM tracked_runs WHERE {_IS_ELIGIBLE_RUN}
    )
    GROUP BY ALL
)
"""
