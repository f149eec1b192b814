-- uses: labelled_legs
SELECT symbol, side, moneyness,
  CASE WHEN premium IS NULL THEN 'unpriced'
       WHEN premium <= 0 THEN 'not_positive'
       WHEN if(side = 'call', 1, -1) * (underlying_last - strike) - premium > 1e-07
         THEN 'below_intrinsic'
       WHEN underlying_last IS NULL OR strike IS NULL THEN 'unchecked'
       ELSE 'plausible' END AS finding,
  count(*) AS legs, sum(long_win)::BIGINT AS long_wins, sum(short_win)::BIGINT AS short_wins
FROM labelled_legs
GROUP BY ALL
