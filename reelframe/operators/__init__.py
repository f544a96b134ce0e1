"""Reusable DataFrame operators."""

from reelframe.operators.aggregates import (
    distinct_count, group_count, group_mean, group_min_max, group_sum, mean_of_means,
    row_count, share_matching,
)
from reelframe.operators.filters import (
    counted_ratings, groups_above, in_genre, released_since, require_positive, tagged,
    with_release_year,
)
from reelframe.operators.joins import (
    attach_extremes, enrich_ratings, genre_movie_means,
    movies_with_genres, one_row_per_movie, ratings_with_genres,
)
from reelframe.operators.ranking import best_rated, first_many, first_n, sort_by, top_per_group, worst_rated

__all__ = [
    "distinct_count", "group_count", "group_mean", "group_min_max", "group_sum", "mean_of_means",
    "row_count", "share_matching",
    "counted_ratings", "groups_above", "in_genre", "released_since", "require_positive", "tagged",
    "with_release_year",
    "attach_extremes", "enrich_ratings", "genre_movie_means",
    "movies_with_genres", "one_row_per_movie", "ratings_with_genres",
    "best_rated", "first_many", "first_n", "sort_by", "top_per_group", "worst_rated",
]
