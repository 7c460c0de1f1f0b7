-- One row per bet leg with its bet, selection, market, event, competition and sport.
SELECT b.bet_id, b.user_id, b.bet_type, b.stake, b.actual_payout, b.status, b.placed_ts, b.settled_ts,
       l.id AS leg_id, l.selection_id, l.odds_at_place, s.name AS selection_name, s.result AS selection_result,
       m.market_id, m.market_type, e.event_id, e.status AS event_status, c.competition_id,
       c.name AS competition_name, c.country_code, sp.sport_id, sp.name AS sport_name
FROM bets b JOIN bet_selections l ON l.bet_id = b.bet_id
JOIN selections s ON s.selection_id = l.selection_id JOIN markets m ON m.market_id = s.market_id
JOIN sport_events e ON e.event_id = m.event_id JOIN competitions c ON c.competition_id = e.competition_id
JOIN sports sp ON sp.sport_id = c.sport_id
