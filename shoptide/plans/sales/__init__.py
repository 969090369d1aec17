"""Sales metrics per site: orders, units sold and gross merchandise value (``gmv``)."""
