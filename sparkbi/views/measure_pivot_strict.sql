SELECT view_id, country, report_date, branch,
       max(measure_values) FILTER (measure_names = 'Orders') AS orders,
       max(measure_values) FILTER (measure_names = 'Gross Sales') AS gross_sales,
       max(measure_values) FILTER (measure_names = 'Average Ticket') AS average_ticket,
       max(measure_values) FILTER (measure_names = 'Fail Rate') AS fail_rate,
       max(measure_values) FILTER (measure_names = 'Prep Minutes') AS prep_minutes,
       max(measure_values) FILTER (measure_names = 'Rating') AS rating
FROM view_measures
WHERE measure_names IS NOT NULL
GROUP BY ALL
HAVING count(*) = count(DISTINCT measure_names)
