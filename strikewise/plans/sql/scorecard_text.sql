-- uses: run_scorecard
WITH written AS (
  SELECT run_id, strategy,
    [CASE WHEN NOT isfinite(x) THEN NULL
          WHEN x::VARCHAR LIKE '%e-%' THEN if(x < 0, '-0.000', '0.000')
          WHEN x::VARCHAR LIKE '%e+%' THEN regexp_replace(x::VARCHAR, '\.|e.*', '', 'g') || '0000'
          ELSE x::VARCHAR END
     FOR x IN [p_random * 100, p_model * 100, lift_pct,
               train_accuracy * 100, test_accuracy * 100, gap_pct]] AS plain
  FROM run_scorecard
)
SELECT run_id, strategy,
  left(plain[1], 4) || '%' AS random_text,
  left(plain[2], 4) || '%' AS model_text,
  left(plain[3], 4) || '%' AS lift_text,
  left(plain[4], 4) || '%' AS train_text,
  left(plain[5], 4) || '%' AS test_text,
  left(plain[6], if(strategy = 'long_call', 4, 5)) || '%' AS gap_text
FROM written
