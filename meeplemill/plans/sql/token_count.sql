-- uses: extract_pages
SELECT filename, count(*) AS pages, sum(token_count)::BIGINT AS tokens, max(token_count) AS longest_page
FROM extract_pages
GROUP BY filename
