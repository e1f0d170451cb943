"""Split each match row into its two team sides.

Per-team statistics count a match once for the home team and once for the
away team.  Doing that with a generator (``inline`` of a two-element array)
keeps it a narrow, codegen'd projection: no shuffle and no second scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def team_sides(df: DataFrame, home: dict, away: dict, keep: list | None = None) -> DataFrame:
    """One row per side.

    ``home`` and ``away`` map output names to the Column (or column name)
    giving that value for the home and the away side; both must have the
    same keys.  ``keep`` lists row columns copied to both sides.
    """
    if list(home) != list(away):
        raise ValueError("home and away sides need the same fields")

    def side(spec):
        return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in spec.items()])

    keep = keep or []
    return df.select(*keep, F.inline(F.array(side(home), side(away))))
