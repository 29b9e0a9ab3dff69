SELECT week_suffix, site, product_type, measure_names, sum(measure_value) AS measure_values
FROM (
    SELECT date_trunc('week', date_day)::DATE - 1 AS week_suffix, site, product_type,
           unnest(['total_impressions', 'clicks', 'impression_cost_usd', 'orders_att', 'orders_total_amount_usd_att'])
               AS measure_names,
           unnest([total_impressions, clicks, impression_cost_usd, orders_att, orders_total_amount_usd_att])
               AS measure_value
    FROM ads_extract
)
GROUP BY ALL
