-- uses: unique_results
WITH times AS (
    SELECT season_id, round_no, driver_number, unnest([1, 2, 3]) AS segment,
           unnest([q1_ms, q2_ms, q3_ms]) AS time_ms
    FROM unique_results
    WHERE kind = 'Q'
)
SELECT *, time_ms - min(time_ms) OVER same_segment AS gap_ms,
       100 * gap_ms / min(time_ms) OVER same_segment AS gap_percent
FROM times
WHERE time_ms > 0
WINDOW same_segment AS (PARTITION BY season_id, round_no, segment)
QUALIFY segment = max(segment) OVER (PARTITION BY season_id, round_no, driver_number)
