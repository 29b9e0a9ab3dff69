SELECT view_id, country, report_date, branch,
       avg(number) FILTER (measure_names = 'Orders') AS orders,
       avg(number) FILTER (measure_names = 'Gross Sales') AS gross_sales,
       avg(number) FILTER (measure_names = 'Average Ticket') AS average_ticket,
       avg(number) FILTER (measure_names = 'Fail Rate') AS fail_rate,
       avg(number) FILTER (measure_names = 'Prep Minutes') AS prep_minutes,
       avg(number) FILTER (measure_names = 'Rating') AS rating
FROM measure_numbers
WHERE view_id NOT IN (SELECT view_id FROM measure_numbers WHERE bare IS NOT NULL AND number IS NULL)
  AND number IS NOT NULL AND country IS NOT NULL AND report_date IS NOT NULL AND branch IS NOT NULL
  AND measure_names IS NOT NULL
GROUP BY ALL
