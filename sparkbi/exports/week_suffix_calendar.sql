SELECT run_date, run_date + shift::INT AS calendar_day, date_trunc('week', calendar_day)::DATE - 1 AS week_suffix
FROM (SELECT run_date, unnest(range(-7, 7)) AS shift
      FROM (SELECT DISTINCT loaded_at::DATE AS run_date FROM settlement_lines))
