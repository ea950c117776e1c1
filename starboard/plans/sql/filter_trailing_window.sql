-- Reviews strictly after the cutoff of 2015-01-02.
SELECT * FROM game_reviews WHERE unixReviewTime > 1404259200
