-- uses: labelled_legs
SELECT symbol, quote_date, dte,
  bought.moneyness AS buy_moneyness, sold.moneyness AS sell_moneyness,
  count(*) AS spreads,
  count(*) FILTER (bought.pnl - sold.pnl > 1e-7) AS wins,
  count(*) FILTER (sold.pnl - bought.pnl > 1e-7) AS losses,
  wins / spreads AS win_rate
FROM labelled_legs bought JOIN labelled_legs sold USING (symbol, side, quote_date, dte)
WHERE side = 'call' AND bought.bucket_code < sold.bucket_code
GROUP BY symbol, quote_date, dte, buy_moneyness, sell_moneyness
