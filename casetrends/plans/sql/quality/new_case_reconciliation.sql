WITH days AS (
    SELECT date,
           sum(d.new_cases)::BIGINT AS new_cases,
           coalesce(-sum(plain.new_cases) FILTER (plain.new_cases < 0), 0)::BIGINT AS revised_down,
           coalesce(sum(confirmed) FILTER (plain.new_cases IS NULL), 0)::BIGINT AS entering
    FROM country_daily d
    JOIN country_deltas plain USING (country, date)
    GROUP BY date
)
SELECT days.*,
       world.new_cases AS world_change,
       world.new_cases - days.new_cases + revised_down - entering AS unexplained
FROM days
JOIN global_new_cases world USING (date)
