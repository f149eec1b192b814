-- uses: labelled_legs, strategies
WITH banded AS (
  SELECT * EXCLUDE moneyness,
    unnest([2, 4, 6, 8, 10]) AS band_pct,
    unnest([0.98, 0.96, 0.94, 0.92, 0.90]::DOUBLE[]) AS lower,
    unnest([1.02, 1.04, 1.06, 1.08, 1.10]::DOUBLE[]) AS upper
  FROM labelled_legs
  WHERE quote_date IS NOT NULL
),
rated AS (
  SELECT band_pct, strategy, symbol, quote_date, dte,
    CASE WHEN strike < lower * underlying_last THEN if(side = 'call', 'ITM', 'OTM')
         WHEN strike > upper * underlying_last THEN if(side = 'call', 'OTM', 'ITM')
         ELSE 'ATM' END AS moneyness,
    count(*) AS legs, avg(if(is_long, long_win, short_win)) AS win_rate
  FROM banded JOIN strategies USING (side)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY band_pct, strategy, symbol, quote_date, dte ORDER BY win_rate DESC, moneyness
  ) AS place
  FROM rated
)
SELECT band_pct, strategy, moneyness, count(*) AS buckets, sum(legs)::BIGINT AS legs,
  avg(win_rate) AS mean_win_rate, count(*) FILTER (place = 1) AS best_slices
FROM ranked
GROUP BY ALL
