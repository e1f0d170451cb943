"""Readers for the season file, the division lookup and the live feeds."""

from touchline.sources.season import (
    read_table,
    read_season_csv,
    conform_season,
    season_ingest,
    CSV_OPTIONS,
)

__all__ = [
    "read_table", "read_season_csv", "conform_season", "season_ingest", "CSV_OPTIONS",
    
]
