SELECT id, name, region, locality, latitude, longitude, launch_attempts, launch_successes,
       fetch_id, fetched_at
FROM launchpad_feed
