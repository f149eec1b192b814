-- uses: build_features, stored_predictions
SELECT strategy, symbol, quote_date, dte, split, label, votes, p_itm, p_atm, p_otm, prediction
FROM build_features JOIN stored_predictions USING (strategy, symbol, quote_date, dte, iv_flag)
