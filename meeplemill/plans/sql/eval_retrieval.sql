-- uses: chunk_pages, embed_chunks, index_stats
WITH sentences AS (
    SELECT game_slug, page, chunk_index, generate_subscripts(parts, 1) AS place, unnest(parts) AS quote
    FROM (SELECT *, string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS parts FROM chunk_pages)
), quotes AS (
    SELECT game_slug, page AS quoted_page, quote, regexp_extract_all(lower(quote), '[\p{L}\p{N}]+') AS terms
    FROM sentences WHERE len(terms) > 0
    QUALIFY row_number() OVER (
        PARTITION BY game_slug, page ORDER BY list_unique(terms) DESC, chunk_index, place) = 1
), vectors AS (
    SELECT game_slug, quoted_page, slot,
        count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY game_slug, quoted_page)) AS share
    FROM (SELECT *, ('0x' || md5(unnest(terms))[:15])::BIGINT % 384 AS slot FROM quotes)
    GROUP BY game_slug, quoted_page, slot
), cosines AS (
    SELECT quoted_page, chunk_id, sum(share * weight) AS cosine
    FROM embed_chunks JOIN chunk_pages USING (chunk_id) JOIN vectors USING (game_slug, slot)
    GROUP BY ALL
), first_hits AS (
    SELECT if(pages >= 100, 'large', 'small') AS book_size, min(rank) FILTER (contains(text, quote)) AS rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY game_slug, quoted_page
            ORDER BY round(coalesce(cosine, 0), 6) DESC, page, chunk_index) AS rank
        FROM quotes JOIN chunk_pages USING (game_slug) LEFT JOIN cosines USING (quoted_page, chunk_id)
    ) JOIN index_stats USING (game_slug)
    GROUP BY game_slug, quoted_page, pages
)
SELECT sizes.book_size, k::INTEGER AS k, count(first_hits.book_size) AS questions,
    count(*) FILTER (rank <= k) AS hits, hits / nullif(questions, 0) AS hit_rate,
    sum(if(rank <= k, 1 / rank, 0)) / nullif(questions, 0) AS mrr
FROM (VALUES ('large'), ('small')) sizes(book_size) CROSS JOIN range(1, 9) counts(k)
LEFT JOIN first_hits ON sizes.book_size = first_hits.book_size
GROUP BY sizes.book_size, k
