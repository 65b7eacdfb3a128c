-- uses: typed_games
WITH lists AS (
    SELECT row_no,
        unnest(['mechanic', 'category', 'designer', 'publisher']) AS family,
        unnest([boardgamemechanic, boardgamecategory, boardgamedesigner, boardgamepublisher]) AS text,
        unnest([mechanics, categories, designers, publishers]) AS plain
    FROM games_raw JOIN typed_games USING (row_no)
), parsed AS (
    SELECT row_no, family,
        CASE WHEN regexp_full_match(text, ' *\[ *((''[^'']*''|"[^"]*") *(, *(''[^'']*''|"[^"]*") *)*)?\] *')
                AND NOT regexp_matches(text, '[\\\p{Cc}]')
            THEN list_transform(regexp_extract_all(text, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2])
            ELSE plain END AS entries
    FROM lists
)
SELECT row_no, family, generate_subscripts(entries, 1)::INTEGER AS position, unnest(entries) AS entry
FROM parsed
