"""canopy: forest-loss panel analytics on Spark.

Wide yearly sheets (one row per administrative unit and canopy-density
threshold, one column per year) are cleaned, reshaped into three long facts
(tree-cover loss, primary-forest loss, carbon flux), checked, and queried with
lookups, trends, rankings, comparisons, shares and intensities.  Every job is a
lazy Spark DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["config"]
