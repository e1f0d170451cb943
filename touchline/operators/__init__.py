"""Reusable DataFrame operators: team sides, size-checked lookups, top-k
with ties, weighted runs, graph iterations and lineage cuts."""

from touchline.operators.sides import team_sides
from touchline.operators.lookup import sized_broadcast
from touchline.operators.lineage import scratch_dir, cut_lineage

__all__ = ["team_sides", "sized_broadcast", "scratch_dir", "cut_lineage"]
