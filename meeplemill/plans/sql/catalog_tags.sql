-- uses: unique_games
SELECT game_id, 'mechanic' AS family, unnest(mechanics) AS tag FROM unique_games
UNION
SELECT game_id, 'category', unnest(categories) FROM unique_games
