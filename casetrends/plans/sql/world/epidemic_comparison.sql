SELECT *, nullif(round_even(deaths / confirmed * 100 * 100, 0) / 100, 'NaN') AS mortality
FROM (
    SELECT epidemic, false AS is_current, start_year, end_year, confirmed, deaths
    FROM past_epidemics
    UNION ALL
    SELECT 'current', true, 2019, 2020, confirmed, deaths FROM global_totals
)
