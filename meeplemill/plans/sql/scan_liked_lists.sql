WITH parsed AS (
    SELECT list_id, CASE WHEN json_valid(body) THEN body END AS doc FROM liked_lists
), checked AS (
    SELECT *, coalesce(
        json_type(doc) = 'OBJECT' AND json_type(doc, '$.liked_game_ids') = 'ARRAY'
        AND len(list_filter(json_extract(doc, '$.liked_game_ids[*]'), lambda x:
            x IS NULL OR json_type(x) NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(x AS BIGINT) IS NULL
        )) = 0, false) AS ok
    FROM parsed
)
SELECT list_id, if(ok, 'ok', 'malformed') AS status,
    CASE WHEN ok AND json_type(doc, '$.username') = 'VARCHAR'
        THEN json_extract_string(doc, '$.username') END AS username,
    CASE WHEN ok THEN TRY_CAST(json_extract(doc, '$.liked_game_ids') AS BIGINT[]) END AS liked_game_ids
FROM checked
