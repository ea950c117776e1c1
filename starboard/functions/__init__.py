"""Column helpers: dates and epochs, ratings, staged JSON documents."""

from starboard.functions.dates import (
    cutoff_epoch, date_to_epoch, epoch_to_iso, epoch_to_timestamp, months_back,
    review_day, snapshot_name, snapshot_path, utc_date,
)
from starboard.functions.ratings import clean_rating, stars

__all__ = ["cutoff_epoch", "date_to_epoch", "epoch_to_iso", "epoch_to_timestamp",
           "months_back", "review_day", "snapshot_name", "snapshot_path", "utc_date",
           "clean_rating", "stars"]
