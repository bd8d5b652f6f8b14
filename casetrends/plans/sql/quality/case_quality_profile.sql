SELECT country,
       count(*) AS n_rows,
       count(*) - count(date) AS n_undated,
       count(*) - count(province) AS n_no_province,
       count(*) FILTER (list_count([confirmed, deaths, recovered]) < 3) AS n_null_counts,
       count(*) FILTER (confirmed < 0 OR deaths < 0 OR recovered < 0) AS n_negative,
       count(*) FILTER (deaths::HUGEINT + recovered > confirmed) AS n_inconsistent,
       min(date) AS first_date,
       max(date) AS last_date
FROM typed_cases
GROUP BY country
