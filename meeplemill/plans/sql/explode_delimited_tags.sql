SELECT DISTINCT game_id, kind, trim(piece, ' ') AS tag
FROM (
    SELECT TRY_CAST(regexp_extract(game_id, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS game_id,
        kind, unnest(string_split(tags, '|')) AS piece
    FROM game_tags
)
WHERE kind IN ('mechanic', 'category') AND game_id IS NOT NULL AND trim(piece, ' ') <> ''
