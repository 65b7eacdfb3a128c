-- uses: typed_reviews
WITH points AS (
    SELECT rating AS v FROM typed_reviews WHERE rating IS NOT NULL
), span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM points
)
SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / 20 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 20 AS bin_end,
    count(*) FILTER (least(floor((v - lo) * 20 / (hi - lo)), 19) = bin) AS ratings
FROM points, span, range(20) bins(bin)
GROUP BY ALL
