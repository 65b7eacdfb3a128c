-- uses: resolved_registry, unique_games
SELECT slug, r.game_id, count(g.game_id) AS matches,
    count(*) FILTER (g.game_id = r.game_id) > 0 AS agrees,
    CASE WHEN agrees THEN r.game_id WHEN matches = 1 THEN min(g.game_id) END AS proposed_game_id
FROM resolved_registry r LEFT JOIN unique_games g ON lower(g.name) = lower(trim(display_name, ' '))
GROUP BY slug, r.game_id
