-- Ten passes of k-means, each comparing every vector with every centroid.
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS components
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF abs(x) <= 131072]) = 64
), centroids AS (
    (
        SELECT 0 AS pass, row_number() OVER (ORDER BY sha256('3:' || vec_id))::INT - 1 AS cluster,
            components AS centroid
        FROM vectors
        QUALIFY cluster < 8
    ) UNION ALL (
        WITH members AS (
            SELECT cluster, components,
                list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(components, centroid)])
                    AS distance
            FROM vectors, centroids
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
        ), sums AS (
            SELECT cluster, place, sum(components[place]) AS total, count(*) AS n
            FROM members, range(1, 65) places(place)
            GROUP BY cluster, place
        ), means AS (
            SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY place) AS mean
            FROM sums
            GROUP BY cluster
        )
        SELECT pass + 1, cluster, coalesce(mean, centroid)
        FROM centroids LEFT JOIN means USING (cluster)
        WHERE pass < 10
    )
), assigned AS (
    SELECT vec_id, cluster, centroid,
        list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(components, centroid)])::BIGINT
            AS distance
    FROM vectors, centroids
    WHERE pass = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
