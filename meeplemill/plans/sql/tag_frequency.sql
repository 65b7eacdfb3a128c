-- uses: clean_games
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, entry))::INTEGER AS rank,
    entry, count(*) AS occurrences
FROM (
    SELECT column_name, unnest(entries) AS entry
    FROM clean_games UNPIVOT (entries FOR column_name IN (mechanics, categories, designers, publishers))
)
GROUP BY column_name, entry
QUALIFY rank <= 30
