-- Revenue per currency by every subset of month, country, VIP tier and bet type.
WITH s AS (
  SELECT strftime(settled_ts, '%Y-%m') AS month, upper(trim(country_code)) AS country, vip_tier, bet_type, b.currency, user_id,
         stake, coalesce(actual_payout, 0) AS payout
  FROM bets b JOIN players p USING (user_id) WHERE b.status IN ('won', 'lost')),
g AS (
  SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                   CASE WHEN grouping(vip_tier) = 0 THEN 'vip_tier' END, CASE WHEN grouping(bet_type) = 0 THEN 'bet_type' END) AS level,
         currency, month, country, vip_tier, bet_type, count(*) AS settled_bets, count(DISTINCT user_id) AS bettors,
         sum(stake) AS total_stakes, sum(stake) - sum(payout) AS ggr
  FROM s GROUP BY currency, CUBE (month, country, vip_tier, bet_type)),
h AS (SELECT *, CAST(ggr * 100 AS HUGEINT) AS a, CAST(total_stakes * 100 AS HUGEINT) AS b FROM g)
SELECT level, currency, month, country, vip_tier, bet_type, settled_bets, bettors, total_stakes, ggr,
       CASE WHEN b <> 0 THEN sign(a) * sign(b) * CAST((abs(a) * 20000 + abs(b)) // (2 * abs(b)) AS DOUBLE) / 100.0 END AS hold_pct
FROM h
