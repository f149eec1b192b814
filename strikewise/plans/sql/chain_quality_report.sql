-- uses: typed_chain
WITH cells AS (
  SELECT r.symbol,
    unnest(['quote_date', 'expire_date', 'dte', 'underlying_last', 'strike',
            'c_last', 'c_iv', 'c_volume', 'p_last', 'p_iv', 'p_volume']) AS field,
    unnest([r.quote_date, r.expire_date,
            r.dte::VARCHAR, r.underlying_last::VARCHAR, r.strike::VARCHAR,
            r.c_last, r.c_iv, r.c_volume, r.p_last, r.p_iv, r.p_volume]) AS raw,
    unnest([year(t.quote_date), year(t.expire_date), t.dte, t.underlying_last, t.strike,
            t.c_last, t.c_iv, t.c_volume, t.p_last, t.p_iv, t.p_volume]) AS parsed
  FROM option_chain r JOIN typed_chain t USING (quote_id)
)
SELECT symbol, field, count(*) AS quotes,
  count(*) FILTER (raw IS NULL OR trim(raw, ' ') = '') AS missing,
  count(*) FILTER (trim(raw, ' ') <> '' AND parsed IS NULL) AS unreadable,
  count(parsed) AS readable,
  count(*) FILTER (parsed = 0) AS zeros,
  count(*) FILTER (parsed < 0) AS negatives
FROM cells
GROUP BY ALL
