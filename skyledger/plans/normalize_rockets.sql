SELECT id, name, type, stages, boosters, cost_per_launch, success_rate_pct, first_flight, country,
       company, fetch_id, fetched_at
FROM rocket_feed
