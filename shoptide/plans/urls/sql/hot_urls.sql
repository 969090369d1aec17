SELECT *
FROM ({{url_ranking_full}})
WHERE rank <= 5
