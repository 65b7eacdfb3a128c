-- uses: catalog_tags
SELECT family, tag, count(*) AS games,
    (row_number() OVER (PARTITION BY family ORDER BY count(*) DESC, tag) - 1)::INTEGER AS position
FROM catalog_tags
GROUP BY family, tag
