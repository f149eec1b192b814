-- uses: nearest_dte, dated_requests, slice_features
SELECT request_id, side, iv_flag AS stored_iv_flag,
  [features[1], if(volatility = 'High', 1, 0)] || features[3:] AS features
FROM nearest_dte
JOIN dated_requests USING (request_id, symbol, quote_date)
JOIN slice_features USING (symbol, side, quote_date, dte)
WHERE features IS NOT NULL
