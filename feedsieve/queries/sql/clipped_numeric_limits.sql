WITH RECURSIVE passes AS (
    SELECT measure, kind AS segment, count(*) AS value_count, list(ln(value)) AS kept, 0 AS rounds
    FROM finite_values WHERE value > 0 GROUP BY measure, kind
    UNION ALL
    SELECT measure, segment, value_count, remaining, rounds + 1
    FROM (SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation + 1e-9) AS remaining
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes))
    WHERE len(remaining) < len(kept)
)
SELECT measure, segment, value_count, value_count - len(kept) AS outliers, rounds,
       exp(list_avg(kept) - 3 * list_stddev_pop(kept)) AS lower_limit,
       exp(list_avg(kept) + 3 * list_stddev_pop(kept)) AS upper_limit
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY measure, segment)
