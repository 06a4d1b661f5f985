"""equiscope: regional equity indicators from census summary extracts, on Spark.

Reads yearly census summary tables (metro or tract grain), computes
employment, poverty, homeownership and housing-cost-burden rates by age and
by disability status, measures disability disparities as odds ratios, ranks
geographies within each year and publishes one labelled long table.
"""

__all__ = ["catalogue"]
