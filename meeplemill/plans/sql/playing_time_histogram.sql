-- uses: clean_games
WITH points AS (
    SELECT least(playing_time, 180)::DOUBLE AS v FROM clean_games WHERE playing_time IS NOT NULL
), span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM points
)
SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / 30 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
    count(*) FILTER (least(floor((v - lo) * 30 / (hi - lo)), 29) = bin) AS games
FROM points, span, range(30) bins(bin)
GROUP BY ALL
