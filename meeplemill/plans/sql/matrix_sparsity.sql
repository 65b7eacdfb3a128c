-- uses: reviews_join_catalog
SELECT *, 1 - reviews / nullif(users::DOUBLE * games, 0) AS sparsity,
    reviews / nullif((SELECT count(*) FROM reviews_raw), 0) AS share
FROM (
    SELECT 'all' AS scope, count(*) AS reviews, count(DISTINCT [username]) AS users,
        count(DISTINCT [id]) AS games
    FROM reviews_raw
    UNION ALL
    SELECT 'catalog', count(*), count(DISTINCT [username]), count(DISTINCT [id])
    FROM reviews_join_catalog
)
