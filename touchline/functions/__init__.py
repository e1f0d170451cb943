"""Column expressions shared by the jobs: number, decimal and date readers,
seasons, results by goals and goal bands."""

from touchline.functions.parsing import (
    num,
    dec,
    match_date,
    season_of,
    result_by_goals,
    goal_band,
    is_bad_int_text,
)

__all__ = [
    "num", "dec", "match_date", "season_of", "result_by_goals", "goal_band",
    "is_bad_int_text",
]
