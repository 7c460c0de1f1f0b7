-- Settled bets of known players with payout, GGR contribution, country and tier.
SELECT b.bet_id, b.user_id, b.bet_type, b.stake, b.actual_payout,
       CAST(coalesce(b.actual_payout, 0) AS DECIMAL(12,2)) AS payout,
       CAST(b.stake - coalesce(b.actual_payout, 0) AS DECIMAL(13,2)) AS ggr_contribution,
       b.status, b.placed_ts, b.settled_ts, b.currency, p.country_code, p.vip_tier
FROM bets b JOIN players p ON p.user_id = b.user_id
WHERE b.status IN ('won', 'lost')
