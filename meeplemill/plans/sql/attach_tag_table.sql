-- uses: unique_games, explode_delimited_tags
SELECT game_id, name,
    coalesce(list(tag ORDER BY tag) FILTER (kind = 'mechanic'), []) AS mechanics,
    coalesce(list(tag ORDER BY tag) FILTER (kind = 'category'), []) AS categories,
    count(*) FILTER (kind = 'mechanic' AND tag = 'Cooperative Game') > 0 AS is_cooperative
FROM unique_games LEFT JOIN explode_delimited_tags USING (game_id)
GROUP BY game_id, name
