-- uses: tag_vocabulary
SELECT game_id,
    coalesce(list(position ORDER BY position) FILTER (family = 'mechanic'), []) AS mechanic_positions,
    coalesce(list(position ORDER BY position) FILTER (family = 'category'), []) AS category_positions,
    (SELECT count(*) FROM tag_vocabulary WHERE family = 'mechanic')::INTEGER AS mechanic_size,
    (SELECT count(*) FROM tag_vocabulary WHERE family = 'category')::INTEGER AS category_size
FROM unique_games LEFT JOIN catalog_tags USING (game_id) LEFT JOIN tag_vocabulary USING (family, tag)
GROUP BY game_id
