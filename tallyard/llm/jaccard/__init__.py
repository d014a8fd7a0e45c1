"""Exact Jaccard join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013)."""

from tallyard.llm.jaccard.join import drop_near_duplicates, jaccard_join
from tallyard.llm.jaccard.similarity import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "jaccard_join"]
