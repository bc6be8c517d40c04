SELECT * FROM standings
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY season_id, kind)
