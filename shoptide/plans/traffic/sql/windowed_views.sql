-- Each page view once for every one-hour window, sliding by five minutes, that it lies in.
SELECT *, make_timestamp((floor(epoch_s / 300)::BIGINT + step) * 300 * 1000000) AS window_end
FROM ({{timed_views}}), range(1, 13) AS steps(step)
