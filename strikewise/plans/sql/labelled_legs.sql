-- The traded legs with their settlement and outcome.
-- uses: traded_legs, leg_profit_labels, settle_quotes
SELECT t.*, s.settle_price, s.settle_source, p.pnl, p.long_win, p.short_win
FROM traded_legs t
JOIN leg_profit_labels p USING (quote_id, side)
JOIN settle_quotes s USING (quote_id)
