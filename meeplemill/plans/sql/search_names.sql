-- uses: unique_games
SELECT search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY length(name), game_id))::INTEGER AS rank,
    game_id, name
FROM (SELECT DISTINCT search_id, lower(trim(q, ' ')) AS text FROM name_searches WHERE text <> '')
JOIN (SELECT game_id, name, lower(name) AS title FROM unique_games) ON contains(title, text)
QUALIFY rank <= 10
