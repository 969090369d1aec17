SELECT make_timestamp((floor(epoch_s / 5)::BIGINT + step) * 5 * 1000000) AS window_end,
       province, count(*) AS cnt
FROM ({{numbered_clicks}}), range(1, 721) AS steps(step)
WHERE by_arrival <= 100
GROUP BY ALL
