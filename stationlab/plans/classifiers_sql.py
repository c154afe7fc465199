"""DuckDB reference queries for the non-iterative classifier jobs."""

from stationlab.plans.shared_sql import (
    PRECIPITATION_DAYS,
    squared_distance,
    valid_vectors_sql,
)

_LABELED = f"(SELECT * FROM {valid_vectors_sql('labeled_points', 5)} WHERE class_label IN (0, 1))"
_QUERIES = valid_vectors_sql("query_points", 5)
_DISTANCE = f"sqrt({squared_distance('q.features', 'p.features', 5)})"

_RANKED_NEIGHBORS = f"""(
    SELECT q.point_id, q.class_label AS own_label, p.point_id AS neighbor_id, p.class_label,
           {_DISTANCE} AS distance,
           row_number() OVER (PARTITION BY q.point_id ORDER BY distance, p.point_id) AS place
    FROM {_LABELED} q JOIN {_LABELED} p ON p.point_id <> q.point_id
    QUALIFY place <= 20)"""

_COMPLETE_EXAMPLES = (
    "(FROM category_examples WHERE feature_a IS NOT NULL AND feature_b IS NOT NULL)"
)
_TRAINING = f"(FROM {_COMPLETE_EXAMPLES} WHERE class_label IN (0, 1))"
_CLASS_COUNTS = "count_if(class_label = 0) AS n0, count_if(class_label = 1) AS n1"

NAIVE_BAYES_SCORES = f"""(
    SELECT example_id, class_label,
           coalesce(a.n0 * b.n0 / nullif(c.n0 * (c.n0 + c.n1), 0), 0) AS score_0,
           coalesce(a.n1 * b.n1 / nullif(c.n1 * (c.n0 + c.n1), 0), 0) AS score_1,
           if(score_0 + score_1 > 0, (score_1 >= score_0)::INT, NULL) AS prediction
    FROM {_COMPLETE_EXAMPLES}
    LEFT JOIN (SELECT feature_a, {_CLASS_COUNTS} FROM {_TRAINING} GROUP BY ALL) a USING (feature_a)
    LEFT JOIN (SELECT feature_b, {_CLASS_COUNTS} FROM {_TRAINING} GROUP BY ALL) b USING (feature_b),
    (SELECT {_CLASS_COUNTS} FROM {_TRAINING}) c)"""

NEAREST_POINTS = f"""
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, point_id)::INT AS neighbor_rank,
       point_id, class_label, distance
FROM (SELECT query_id, point_id, class_label, {_DISTANCE} AS distance
      FROM {_QUERIES} q, {_LABELED} p)
QUALIFY neighbor_rank <= 10
"""

KNN_CLASSIFY = f"""
SELECT query_id, avg(class_label) AS share, (share >= 0.5)::INT AS prediction
FROM {_QUERIES} LEFT JOIN ({NEAREST_POINTS}) USING (query_id) GROUP BY query_id
"""

RADIUS_CLASSIFY = f"""
SELECT query_id, count(class_label) AS n_points, avg(class_label) AS share,
       (share > 0.5)::INT AS prediction
FROM {_QUERIES} q LEFT JOIN {_LABELED} p ON {_DISTANCE} <= 20 GROUP BY query_id
"""

APPROX_NEIGHBOR_GRAPH = f"""
SELECT point_id, place::INT AS neighbor_rank, neighbor_id, distance
FROM {_RANKED_NEIGHBORS} WHERE place <= 10
"""

KNN_CHOOSE_K = f"""
SELECT k, count(*) AS n_points, count(*) FILTER (prediction = own_label) AS n_correct
FROM (
    SELECT k, own_label, (avg(class_label) >= 0.5)::INT AS prediction
    FROM {_RANKED_NEIGHBORS} JOIN unnest([1, 5, 10, 20]) sizes(k) ON place <= k
    GROUP BY k, point_id, own_label)
GROUP BY k
"""

NAIVE_BAYES_FIT = f"""
SELECT class_label, feature, category, n_examples,
       sum(n_examples) OVER (PARTITION BY feature, class_label)
           / sum(n_examples) OVER (PARTITION BY feature) AS prior,
       n_examples / sum(n_examples) OVER (PARTITION BY feature, class_label) AS likelihood
FROM (
    SELECT class_label, 'feature_a' AS feature, feature_a AS category, count(*) AS n_examples
    FROM {_TRAINING} GROUP BY ALL
    UNION ALL SELECT class_label, 'feature_b', feature_b, count(*) FROM {_TRAINING} GROUP BY ALL)
"""

NAIVE_BAYES_CLASSIFY = f"""
SELECT example_id, score_0, score_1, score_0 / nullif(score_1, 0) AS odds, prediction
FROM {NAIVE_BAYES_SCORES}
"""

NAIVE_BAYES_CHOOSE_THRESHOLD = f"""
WITH left_out AS (
    SELECT class_label AS y,
           coalesce((a.n0 - 1 + y) * (b.n0 - 1 + y) / nullif(c.n0 - 1 + y, 0), 0) AS score_0,
           coalesce((a.n1 - y) * (b.n1 - y) / nullif(c.n1 - y, 0), 0) AS score_1,
           round(score_1 / nullif(score_0 + score_1, 0), 9) AS p
    FROM {_TRAINING}
    JOIN (SELECT feature_a, {_CLASS_COUNTS} FROM {_TRAINING} GROUP BY ALL) a USING (feature_a)
    JOIN (SELECT feature_b, {_CLASS_COUNTS} FROM {_TRAINING} GROUP BY ALL) b USING (feature_b),
    (SELECT {_CLASS_COUNTS} FROM {_TRAINING}) c
), outcomes AS (
    SELECT t::INT AS threshold_pct,
           count(y) FILTER (y = 1 AND p >= t / 100) AS n_true_pos,
           count(y) FILTER (y = 0 AND p >= t / 100) AS n_false_pos,
           count(y) FILTER (y = 0 AND p < t / 100) AS n_true_neg,
           count(y) FILTER (y = 1 AND p < t / 100) AS n_false_neg,
           count(y) FILTER (p IS NULL) AS n_undecided
    FROM range(101) thresholds(t) LEFT JOIN left_out ON true GROUP BY t)
SELECT *, row_number() OVER (ORDER BY n_true_pos + n_true_neg DESC, threshold_pct) = 1 AS best
FROM outcomes
"""

CLASSIFY_GIVEN_EXAMPLES = f"""
SELECT 'knn' AS model, '1;2;3;4;5' AS example, count(*) AS n_support, avg(class_label) AS share,
       (share >= 0.5)::INT AS prediction
FROM (FROM {_LABELED}
      ORDER BY {squared_distance("features", "[1, 2, 3, 4, 5]", 5)}, point_id LIMIT 10)
UNION ALL
SELECT 'radius', '0;0;0;0;0', count(*), avg(class_label), (avg(class_label) > 0.5)::INT
FROM {_LABELED} WHERE sqrt({squared_distance("features", "[0, 0, 0, 0, 0]", 5)}) <= 20
UNION ALL
SELECT 'naive_bayes', example, sum(n_equal)::BIGINT,
       sum(score * c) / nullif(sum(score), 0) AS share,
       (share >= 0.5)::INT
FROM (
    SELECT a || ';' || b AS example, c,
           count(*) FILTER (feature_a = a AND feature_b = b) AS n_equal,
           count(*) FILTER (feature_a = a) * count(*) FILTER (feature_b = b) / count(*) AS score
    FROM (VALUES ('0', '0'), ('0', 'site1')) given(a, b) CROSS JOIN range(2) classes(c)
    LEFT JOIN {_TRAINING} ON class_label = c GROUP BY example, c)
GROUP BY example
"""

RAIN_TOMORROW_BAYES = f"""
WITH days AS {PRECIPITATION_DAYS}, situations AS (
    SELECT month(today.obs_date)::INT AS month, today.total >= 1 AS wet_today,
           count(*) FILTER (tomorrow.total >= 1) AS wet, count(*) FILTER (tomorrow.total < 1) AS dry
    FROM days today
    JOIN days tomorrow
      ON tomorrow.station = today.station AND tomorrow.obs_date = today.obs_date + 1
    GROUP BY ALL
), scores AS (
    SELECT *,
           coalesce(sum(wet) OVER (PARTITION BY month) * sum(wet) OVER (PARTITION BY wet_today)
                    / nullif(sum(wet) OVER (), 0), 0) AS wet_score,
           coalesce(sum(dry) OVER (PARTITION BY month) * sum(dry) OVER (PARTITION BY wet_today)
                    / nullif(sum(dry) OVER (), 0), 0) AS dry_score
    FROM situations)
SELECT month, wet_today, wet + dry AS n_examples, wet / (wet + dry) AS observed_share,
       wet_score / (wet_score + dry_score) AS probability
FROM scores
"""

SVM_PREDICT = f"""
SELECT point_id,
       0.5 * features[1] - 0.375 * features[2] + 0.625 * features[3] - 0.25 * features[4] AS score,
       sign(score)::INT AS prediction,
       if(class_label IN (-1, 1), class_label * score < 1, NULL) AS inside_margin
FROM {valid_vectors_sql("signed_points", 4)}
"""
