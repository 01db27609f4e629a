"""Reusable DataFrame operators."""

from tessera.operators.groups import connected_components
from tessera.operators.journeys import earliest_arrivals
from tessera.operators.overlap import largest_overlaps
from tessera.operators.reach import fewest_legs
from tessera.operators.topk import top_k
from tessera.operators.triangles import triangle_counts
from tessera.operators.visits import visit_shares

__all__ = ["connected_components", "earliest_arrivals", "fewest_legs", "largest_overlaps", "top_k", "triangle_counts",
           "visit_shares"]
