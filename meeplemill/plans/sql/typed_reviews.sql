SELECT review_id, username, rating AS rating_text, id,
    TRY_CAST(regexp_extract(id, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS game_id,
    CASE WHEN regexp_full_match(rating, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST(rating AS DOUBLE)) THEN TRY_CAST(rating AS DOUBLE) END AS rating
FROM reviews_raw
