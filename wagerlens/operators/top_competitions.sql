-- Twenty sport-competition-country groups with the most stakes placed since 2024-06-01, per leg.
SELECT sp.name AS sport, c.name AS competition, c.country_code, count(*) AS bet_count,
       count(DISTINCT b.user_id) AS unique_bettors, CAST(sum(b.stake) AS DECIMAL(22,2)) AS total_staked
FROM bets b JOIN bet_selections l ON l.bet_id = b.bet_id
JOIN selections s ON s.selection_id = l.selection_id JOIN markets m ON m.market_id = s.market_id
JOIN sport_events e ON e.event_id = m.event_id JOIN competitions c ON c.competition_id = e.competition_id
JOIN sports sp ON sp.sport_id = c.sport_id
WHERE b.placed_ts >= TIMESTAMP '2024-06-01 00:00:00'
GROUP BY 1, 2, 3 ORDER BY total_staked DESC, sport NULLS LAST, competition NULLS LAST, country_code NULLS LAST
LIMIT 20
