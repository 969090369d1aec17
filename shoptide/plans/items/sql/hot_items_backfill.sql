SELECT window_end::DATE AS day, *
FROM ({{hot_items}})
