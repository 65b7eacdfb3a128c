WITH cells AS (
    SELECT 'games_raw' AS table_name, column_name, cell
    FROM games_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'reviews_raw', column_name, cell
    FROM reviews_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (review_id))))
)
SELECT table_name, column_name, count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS missing_count, count(*) AS row_count
FROM cells
GROUP BY ALL
