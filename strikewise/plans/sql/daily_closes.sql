-- The official close, once per underlying and day.
SELECT DISTINCT symbol, price_date, if(isfinite(close_price), close_price, NULL) AS close_price
FROM underlying_prices
