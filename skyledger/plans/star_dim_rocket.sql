-- over the star
SELECT * FROM dim_rocket
