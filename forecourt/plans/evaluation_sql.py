"""DuckDB reference queries that the tests use to verify the evaluation jobs' results."""

_METRICS_CTE = """
WITH scorable AS (
    SELECT DISTINCT run_id, model_name, split, external_id, actual_price, scored_at,
           abs(actual_price - predicted_price) AS error
    FROM model_predictions WHERE isfinite(actual_price) AND isfinite(predicted_price)
), metrics AS (
    SELECT run_id, model_name, split, count(*) AS row_count, avg(error) AS mae,
           sqrt(avg(error * error)) AS rmse,
           CASE WHEN min(actual_price) = max(actual_price) THEN if(max(error) = 0, 1, 0)
                ELSE 1 - avg(error * error) / nullif(var_pop(actual_price), 0) END AS r2,
           100 * avg(error / nullif(abs(actual_price), 0)) AS mape,
           quantile_cont(error, 0.5) AS median_ae, quantile_cont(error, 0.9) AS percentile_90_error
    FROM scorable GROUP BY run_id, model_name, split
)"""

_LATEST_METRICS_CTE = f"""{_METRICS_CTE}, latest AS (
    SELECT run_id, model_name, mae, rmse, least(greatest(r2, -99.9999), 99.9999) AS r2_score,
           if(mape > 99.9999, 99.9999, mape) AS mape, median_ae, percentile_90_error
    FROM metrics WHERE split = 'test' AND run_id = (SELECT max(run_id) FROM metrics)
)"""

REGRESSION_METRICS = f"{_METRICS_CTE} SELECT * FROM metrics"

MODEL_LEADERBOARD = f"""{_METRICS_CTE}, models AS (
    SELECT run_id, model_name, test.r2 AS test_r2, test.mae AS test_mae, test.rmse AS test_rmse,
           test.mape AS test_mape, train.r2 AS train_r2, train.mae AS train_mae,
           (row_number() OVER (PARTITION BY run_id ORDER BY first_scored, model_name))::INT
               AS position
    FROM (FROM metrics WHERE split = 'test') test
    LEFT JOIN (FROM metrics WHERE split = 'train') train USING (run_id, model_name)
    JOIN (SELECT run_id, model_name, min(scored_at) AS first_scored FROM scorable GROUP BY ALL)
        USING (run_id, model_name)
)
SELECT * EXCLUDE (position),
       (row_number() OVER (PARTITION BY run_id ORDER BY test_r2 DESC, position))::INT AS r2_rank,
       r2_rank = 1 AS is_best, position AS training_order,
       max(test_r2) OVER (PARTITION BY run_id ORDER BY position) AS best_r2_so_far,
       NOT EXISTS (FROM models earlier
                   WHERE earlier.run_id = m.run_id AND earlier.position < m.position
                     AND earlier.test_r2 >= m.test_r2) AS was_new_best
FROM models m
"""

SPREAD_CONFIDENCE = """
WITH tested AS (
    SELECT DISTINCT run_id, model_name, external_id, predicted_price
    FROM model_predictions WHERE split = 'test' AND isfinite(predicted_price)
), measured AS (
    SELECT *, abs(predicted_price - avg(predicted_price) OVER model) AS distance,
           stddev_pop(predicted_price) OVER model AS spread
    FROM tested WINDOW model AS (PARTITION BY run_id, model_name)
), scored AS (
    SELECT run_id, model_name, external_id,
           least(greatest(100 * exp(-distance / (spread + 1e-8) / 3), 20), 95) AS confidence,
           coalesce(100 / (1 + distance / nullif(spread, 0)), 100) AS confidence_basic
    FROM measured
)
SELECT *, avg(confidence) OVER (PARTITION BY run_id, model_name) AS avg_confidence FROM scored
"""

SAMPLED_PREDICTION_INTERVALS = """
WITH samples AS (
    SELECT run_id, model_name, external_id, unnest(sample_prices) AS price
    FROM (SELECT DISTINCT run_id, model_name, external_id, sample_prices FROM model_predictions)
)
SELECT run_id, model_name, external_id, count(*)::INT AS sample_count, avg(price) AS mean_price,
       stddev_pop(price) AS std_price, greatest(100 * (1 - std_price / 50000), 0) AS confidence,
       quantile_cont(price, 0.025) AS lower_bound, quantile_cont(price, 0.975) AS upper_bound
FROM samples WHERE isfinite(price) GROUP BY run_id, model_name, external_id
"""

REGISTER_MODELS = f"""{_LATEST_METRICS_CTE}
SELECT model_name AS name, if(id IS NULL, 'inserted', 'updated') AS action, id AS stored_id,
       '3.0.0' AS version, true AS is_active, latest.* EXCLUDE (run_id, model_name),
       coalesce(created_at, TIMESTAMP '2025-12-31') AS created_at,
       TIMESTAMP '2025-12-31' AS updated_at
FROM latest LEFT JOIN ml_models ON ml_models.name = model_name
UNION ALL
SELECT name, 'kept', id, version, is_active, mae, rmse, r2_score, mape, median_ae,
       percentile_90_error, created_at, updated_at
FROM ml_models WHERE name NOT IN (SELECT model_name FROM latest)
"""

STORE_COMPARISON_METRICS = f"""{_LATEST_METRICS_CTE}, segments AS (
    SELECT run_id, model_name,
           avg(error) FILTER (WHERE actual_price >= 0 AND actual_price < 100000) AS cheap,
           avg(error) FILTER (WHERE actual_price >= 100000 AND actual_price < 300000) AS middling,
           avg(error) FILTER (WHERE actual_price >= 300000 AND actual_price < 500000) AS dear,
           avg(error) FILTER (WHERE actual_price >= 500000) AS dearest
    FROM scorable WHERE split = 'test' GROUP BY run_id, model_name
)
SELECT model_name, id AS model_id,
       (SELECT r.id FROM model_training_runs r ORDER BY r.created_at DESC, r.id DESC LIMIT 1)
           AS training_run_id,
       latest.* EXCLUDE (run_id, model_name),
       coalesce(cheap, latest.mae) AS mae_under_100k,
       coalesce(middling, latest.mae) AS mae_100k_to_300k,
       coalesce(dear, latest.mae) AS mae_300k_to_500k,
       coalesce(dearest, latest.mae) AS mae_over_500k
FROM latest JOIN segments USING (run_id, model_name) JOIN ml_models ON name = model_name
WHERE EXISTS (FROM model_training_runs)
"""
