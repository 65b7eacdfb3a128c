-- uses: checked_questions, embed_chunks
WITH accepted AS (
    SELECT * FROM checked_questions WHERE status = 'ok'
), question_vectors AS (
    SELECT question_id, game_slug, slot,
        count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY question_id)) AS share
    FROM (
        SELECT *, ('0x' || md5(term)[:15])::BIGINT % 384 AS slot
        FROM (SELECT *, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS term FROM accepted)
    )
    GROUP BY question_id, game_slug, slot
), cosines AS (
    SELECT question_id, chunk_id, sum(share * weight) AS cosine
    FROM embed_chunks JOIN chunk_pages USING (chunk_id) JOIN question_vectors USING (game_slug, slot)
    GROUP BY ALL
)
SELECT question_id,
    (row_number() OVER (
        PARTITION BY question_id ORDER BY round(coalesce(cosine, 0), 6) DESC, page, chunk_index
    ))::INTEGER AS rank,
    chunk_id, page, coalesce(cosine, 0) AS similarity
FROM accepted JOIN chunk_pages USING (game_slug) LEFT JOIN cosines USING (question_id, chunk_id)
QUALIFY rank <= top_k_chunks
