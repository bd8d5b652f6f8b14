WITH standings AS (
    SELECT date,
           row_number() OVER (PARTITION BY date ORDER BY confirmed DESC, country)::INTEGER AS rank,
           country, confirmed
    FROM country_daily
)
SELECT today.*, yesterday.rank AS previous_rank
FROM standings today
LEFT JOIN standings yesterday
    ON yesterday.country = today.country AND yesterday.date = today.date - 1
WHERE today.rank <= 15
