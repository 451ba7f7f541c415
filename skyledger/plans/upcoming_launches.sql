-- after launch_records_extended
SELECT l.id, l.name, l.date_utc, l.date_precision, r.name AS RocketName, lp.name AS Launchpad
FROM latest_launch l
LEFT JOIN dim_rocket r ON l.rocket = r.id
LEFT JOIN dim_launchpad lp ON l.launchpad = lp.id
WHERE l.upcoming
