-- Per product: oldest and latest review time, also as ISO-8601 text in UTC.
WITH s AS (SELECT asin, min(unixReviewTime) AS oldest_note, max(unixReviewTime) AS latest_note
           FROM game_reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT asin, oldest_note, latest_note,
       strftime(make_timestamp(oldest_note * 1000000), '%Y-%m-%dT%H:%M:%S') AS oldest_note_date,
       strftime(make_timestamp(latest_note * 1000000), '%Y-%m-%dT%H:%M:%S') AS latest_note_date
FROM s
