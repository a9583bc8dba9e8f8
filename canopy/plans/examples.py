"""Parameters of the packaged example jobs.

The tools take any country, list or year; the packaged jobs ask about a few
fixed members of the member list (which is fixed), so that their answers and
the reference SQL of the tests use the same arguments.
"""

# The country asked about by the single-country example jobs.
COUNTRY = "Upper Trãsglo"
# The countries compared by the comparison example jobs (the last one is a
# canonical name that the alias list maps to; it need not be a member).
COUNTRIES = ("Upper Trãsglo", "Chaltobrertar", "East Shiskduxploskstan", "Plurvend", "Iaan")
# Filters of the ad-hoc statistics and dictionary-filter examples.
FILTER_YEAR = 2020
FILTER_THRESHOLDS = (30, 50)
FORMAT_YEAR = 2024
SHARE_LIMIT = 50.0


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def sql_list(values) -> str:
    return "(" + ", ".join(sql_text(v) if isinstance(v, str) else str(v) for v in values) + ")"
