"""The default training mixture, intended as a starting point. A corpus with other sources needs its own recipe."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.mixing import Level, Recipe

SOURCES_BY_DOMAIN = {
    "science": ("src8", "src9", "src10", "src11"),
    "books": ("src12", "src13", "src14", "src15"),
    "forums": ("src16", "src17", "src18", "src19"),
}

# Target the corpus's total token count, downweighting web and English text. Sample each document at most twice.
PRETRAINING = Recipe(
    levels=(
        Level("domain", {"web": 0.45, "science": 0.25, "books": 0.2, "forums": 0.1}),
        Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, otherwise=0.05),
        Level("source"),
    ),
    max_epochs=2,
)


def with_domain(
    docs: DataFrame,
    sources_by_domain: Mapping[str, Sequence[str]] = SOURCES_BY_DOMAIN,
    default_domain: str = "web",
) -> DataFrame:
    """Add a ``domain`` column derived from each document's source, overwriting any existing one."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in sources_by_domain.items()
    ]
    return docs.withColumn("domain", F.coalesce(*domain_cases, F.lit(default_domain)))
