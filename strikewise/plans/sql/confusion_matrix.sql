-- uses: score_stored_models
WITH scored AS (SELECT DISTINCT strategy, split FROM score_stored_models),
cells AS (
  SELECT *, unnest([-1, 0, 1]) AS prediction
  FROM (SELECT *, unnest([-1, 0, 1]) AS label FROM scored)
),
counted AS (
  SELECT strategy, split, label, prediction, count(votes) AS slices
  FROM cells LEFT JOIN score_stored_models USING (strategy, split, label, prediction)
  GROUP BY ALL
)
SELECT *,
  slices / nullif(sum(slices) OVER (PARTITION BY strategy, split, label), 0) AS share_of_label,
  slices / nullif(sum(slices) OVER (PARTITION BY strategy, split, prediction), 0)
    AS share_of_prediction
FROM counted
