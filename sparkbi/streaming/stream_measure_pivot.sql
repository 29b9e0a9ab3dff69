SELECT view_id, country, report_date,
       avg(number) FILTER (measure_names = 'Orders') AS orders,
       avg(number) FILTER (measure_names = 'Gross Sales') AS gross_sales,
       avg(number) FILTER (measure_names = 'Average Ticket') AS average_ticket,
       avg(number) FILTER (measure_names = 'Fail Rate') AS fail_rate,
       avg(number) FILTER (measure_names = 'Prep Minutes') AS prep_minutes,
       avg(number) FILTER (measure_names = 'Rating') AS rating
FROM measure_numbers
WHERE number IS NOT NULL AND country IS NOT NULL AND report_date IS NOT NULL
  AND measure_names IN ('Orders', 'Gross Sales', 'Average Ticket', 'Fail Rate', 'Prep Minutes', 'Rating')
GROUP BY ALL
