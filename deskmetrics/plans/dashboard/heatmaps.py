"""CSAT by region and demographic group, in long and pivoted formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from deskmetrics.functions.measures import age_band
from deskmetrics.functions.ratios import rounded_ratio
from deskmetrics.plans.dashboard.facts import avg_csat, source_facts
from deskmetrics.sources.schemas import GENDERS
from deskmetrics.sources.tables import DeskCatalog


def aggregate_csat_cells(facts: DataFrame, region: str, demographic: str) -> DataFrame:
    """Return the response count and mean rating for each group with tickets, even if unrated."""
    return facts.groupBy(region, demographic).agg(
        coalesce(F.sum("ratings"), lit(0)).alias("responses"),
        avg_csat().alias("avg_csat"),
    )


def build_csat_matrix(
    facts: DataFrame, region: str, demographic: str, pivot_values: Mapping[str, object]
) -> DataFrame:
    """Pivot mean CSAT to one row per region.

    ``pivot_values`` maps each output column name to the demographic value it covers.
    """

    def avg_rating_for(value: object):
        is_match = col(demographic) == value
        return rounded_ratio(
            F.sum(when(is_match, col("rating_sum"))),
            F.sum(when(is_match, col("ratings"))),
        )

    return facts.groupBy(region).agg(
        *(avg_rating_for(v).alias(name) for name, v in pivot_values.items())
    )


def _load_demographic_facts(catalog: DeskCatalog) -> DataFrame:
    return source_facts(
        catalog, "team", "location", member_columns=[age_band(), "gender", "state"]
    )


def csat_by_demographic(
    spark: SparkSession,
    data_dir: str,
    region: str = "location",
    demographic: str = "age_band",
) -> DataFrame:
    """Return the CSAT heatmap cells by agent location and member age band.

    ``region`` may also be ``team`` or ``state``, and ``demographic`` may be ``gender``.
    """
    return aggregate_csat_cells(
        _load_demographic_facts(DeskCatalog(spark, data_dir)), region, demographic
    )


def csat_heatmap(
    spark: SparkSession, data_dir: str, region: str = "location"
) -> DataFrame:
    """Pivot mean CSAT with agent locations as rows and member genders as columns."""
    pivot_values = {gender.lower().replace("-", "_"): gender for gender in GENDERS}
    return build_csat_matrix(
        _load_demographic_facts(DeskCatalog(spark, data_dir)),
        region,
        "gender",
        pivot_values,
    )
