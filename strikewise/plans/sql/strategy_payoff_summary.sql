-- uses: strategy_payoffs
SELECT strategy,
  coalesce(p.moneyness, 'ALL') AS moneyness, coalesce(p.volatility, 'ALL') AS volatility,
  count(*) AS legs, count(payoff) AS known, count(*) FILTER (payoff > 0) / count(*) AS win_rate,
  avg(payoff) AS mean_payoff, min(payoff) AS worst_payoff, max(payoff) AS best_payoff
FROM strategy_payoffs p
GROUP BY strategy, CUBE (p.moneyness, p.volatility)
