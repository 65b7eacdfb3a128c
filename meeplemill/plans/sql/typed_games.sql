-- Every raw catalog row with its values read, and the first reason to drop it.
WITH parsed AS (
    SELECT row_no,
        TRY_CAST(regexp_extract(id, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS game_id,
        trim(name, ' ') AS name,
        list_transform(
            [minplayers, maxplayers, playingtime, minplaytime, maxplaytime, usersrated, yearpublished],
            lambda x: TRY_CAST(regexp_extract(x, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)
        ) AS integers,
        list_transform(
            [averageweight, average, bayesaverage],
            lambda x: CASE WHEN regexp_full_match(x, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
        ) AS doubles,
        list_transform(
            [boardgamemechanic, boardgamecategory, boardgamedesigner, boardgamepublisher],
            lambda x: CASE WHEN coalesce(trim(x, ' '), '') IN ('', '[]') THEN []::VARCHAR[]
                ELSE regexp_split_to_array(replace(regexp_replace(
                    regexp_replace(trim(x, ' '), '^\[', ''), '\]$', ''), '''', ''), ',\s*') END
        ) AS lists
    FROM games_raw
)
SELECT row_no, game_id, name,
    integers[1] AS min_players, integers[2] AS max_players, integers[3] AS playing_time,
    integers[4] AS min_play_time, integers[5] AS max_play_time,
    doubles[1] AS avg_weight, doubles[2] AS avg_rating, doubles[3] AS bayes_average,
    integers[6] AS num_ratings, integers[7] AS year_published,
    lists[1] AS mechanics, lists[2] AS categories, lists[3] AS designers, lists[4] AS publishers,
    CASE WHEN game_id IS NULL THEN 'bad_id'
        WHEN coalesce(name, '') = '' THEN 'no_name'
        WHEN integers[7] NOT BETWEEN 1900 AND 2026 THEN 'bad_year'
        ELSE 'kept' END AS outcome
FROM parsed
