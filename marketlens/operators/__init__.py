"""DataFrame operators shared by the jobs."""

from marketlens.operators.aggregates import arg_least, ranked_top, unpivot_pairs
from marketlens.operators.as_of import latest_before
from marketlens.operators.joins import skew_safe_join
from marketlens.operators.lineage import cut_lineage

__all__ = ["arg_least", "cut_lineage", "latest_before", "ranked_top", "skew_safe_join", "unpivot_pairs"]
