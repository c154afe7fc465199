"""DuckDB SQL equivalents of the non-iterative clustering jobs."""

from stationlab.plans.shared_sql import squared_distance, valid_vectors_sql

_POINTS = valid_vectors_sql("cluster_points", 3)

KMEANS_ASSIGN = f"""
SELECT point_id, cluster, {squared_distance("features", "centre", 3)} AS squared_distance
FROM {_POINTS}, (VALUES (0, [0, 0, 0]), (1, [6, 4, -2]), (2, [-4, 8, 6])) centres(cluster, centre)
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY squared_distance, cluster) = 1
"""

# Each covariance matrix is encoded as its determinant and the upper triangle of its adjugate.
GMM_RESPONSIBILITIES = f"""
WITH components(component, weight, mean, determinant, xx, xy, xz, yy, yz, zz) AS (VALUES
    (0, 0.5, [0, 0, 0], 3, 2, -1, 0, 2, 0, 3),
    (1, 0.3, [6, 4, -2], 1, 1, 0, 0, 1, 0, 1),
    (2, 0.2, [-4, 8, 6], 3, 2, -2, -1, 5, 1, 2)
), densities AS (
    SELECT point_id, component,
           features[1] - mean[1] AS x, features[2] - mean[2] AS y, features[3] - mean[3] AS z,
           xx * x * x + yy * y * y + zz * z * z
               + 2 * (xy * x * y + xz * x * z + yz * y * z) AS form,
           -(3 * ln(2 * pi()) + ln(determinant) + form / determinant) / 2 AS log_density,
           ln(weight) + log_density AS joint
    FROM {_POINTS}, components
), shares AS (
    SELECT *, odds / sum(odds) OVER (PARTITION BY point_id) AS share
    FROM (SELECT *, exp(joint - max(joint) OVER (PARTITION BY point_id)) AS odds FROM densities))
SELECT point_id, component, log_density, if(share < 1e-200, 0, share) AS responsibility FROM shares
"""

WIDE_CLASS_MOMENTS = f"""
SELECT label, dim_i::INT AS dim_i, dim_j::INT AS dim_j, count(*) AS n_points,
       avg(embedding[dim_i + 1]::DOUBLE) AS mean_i, avg(embedding[dim_j + 1]::DOUBLE) AS mean_j,
       covar_pop(embedding[dim_i + 1]::DOUBLE, embedding[dim_j + 1]::DOUBLE) AS covariance
FROM {valid_vectors_sql("embeddings", 64, "embedding")}, range(64) i(dim_i), range(64) j(dim_j)
WHERE label IS NOT NULL AND dim_i <= dim_j
GROUP BY ALL
"""
