-- What the deliveries move of each underlying's examples, by comparing two rebuilds.
-- uses: apply_deliveries_end_to_end
WITH moves AS (
  SELECT symbol,
    count(*) FILTER (presence <> 'new') AS previous_examples,
    count(*) FILTER (presence = 'new') AS inserted,
    count(*) FILTER (presence = 'old') AS deleted,
    count(*) FILTER (label <> previous_label) AS relabelled,
    count(*) FILTER (presence = 'both' AND prediction IS DISTINCT FROM previous_prediction)
      AS repredicted
  FROM apply_deliveries_end_to_end
  GROUP BY symbol)
SELECT *, (deleted + relabelled) / nullif(previous_examples, 0) AS restated_share,
  coalesce(restated_share > 0.25, false) AS is_suspect
FROM moves
WHERE inserted + deleted + relabelled + repredicted > 0
