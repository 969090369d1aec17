-- When no request comes too late, the revisions end at the final ranking.
SELECT *
FROM ({{hot_urls}})
